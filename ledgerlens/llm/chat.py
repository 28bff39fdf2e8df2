r"""Formats conversations as training text and proves that they can be read back.

A turn is ``<s>[INST]role[/INST]text</s>``.  The grammar is simple: a formatted
text is cut at every control string, and each turn has two parts of its own, the
role and the text.  Every turn is rendered plainly first and parsed again.  If
that does not give back its role and text, because they contain control strings
or look like escaped ones, its content is escaped: each such string gets one more
backslash behind its first character (``<\s>``), and reading takes one off.

The loss mask lists the parts (texts between control strings, counted from 0)
on which a model is trained: the text of every assistant turn.

Defined cases: turns are ordered by ``turn``, role and text, NULL first, and
repeated rows all stay; a NULL role or text is the empty text; rows without
``conv_id`` form one conversation; no rows give an empty table.  A conversation
becomes one row, so it must fit into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import whole_text

TURN_START, ROLE_END, TURN_END = "<s>[INST]", "[/INST]", "</s>"
CONTROL = r"</?s>|\[/?INST\]"
# Control strings of a turn, and the places of its role and its text among its parts.
PARTS_PER_TURN, ROLE_PART, TEXT_PART = 4, 2, 3
LEARNED_ROLE = "assistant"


def _escape(content: Column) -> Column:
    return F.regexp_replace(content, r"([<\[])(\\*)(/?(?:s>|INST\]))", r"$1\\$2$3")


def _unescape(content: Column) -> Column:
    return F.regexp_replace(content, r"([<\[])\\(\\*)(/?(?:s>|INST\]))", "$1$2$3")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN_START), role, F.lit(ROLE_END), text, F.lit(TURN_END))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    parts = F.split(formatted, CONTROL)
    firsts = F.filter(parts, lambda part, i: (i % PARTS_PER_TURN == ROLE_PART))
    texts = F.filter(parts, lambda part, i: (i % PARTS_PER_TURN == TEXT_PART))
    return F.zip_with(firsts, texts, lambda role, text: F.struct(_unescape(role).alias("role"), _unescape(text).alias("text")))


def learned_text(formatted: Column, loss_parts: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    parts = F.split(formatted, CONTROL)
    return F.array_join(F.transform(loss_parts, lambda i: _unescape(F.get(parts, i))), "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_parts)`` for every conversation."""
    source = turns.select("conv_id", "turn", whole_text(F.col("role")).alias("role"), whole_text(F.col("text")).alias("text"))
    plain = source.withColumn("rendered", _render(F.col("role"), F.col("text")))
    same = parse_turns(F.col("rendered")) == F.array(F.struct("role", "text"))
    escaped = _render(_escape(F.col("role")), _escape(F.col("text")))
    rendered = plain.withColumn("rendered", F.when(same, F.col("rendered")).otherwise(escaped))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "rendered")))
    whole = rendered.groupBy("conv_id").agg(ordered.alias("turns")).withColumns(
        {
            "formatted": F.array_join("turns.rendered", ""),
            "source": F.transform("turns", lambda turn: F.struct(turn["role"], turn["text"])),
        }
    )
    learned = F.transform("turns", lambda turn, i: F.when(turn["role"] == LEARNED_ROLE, i * PARTS_PER_TURN + TEXT_PART))
    failure = F.raise_error(F.concat(F.lit("conversation cannot be read back: "), F.coalesce(F.col("conv_id").cast("string"), F.lit("NULL"))))
    checked = F.when(parse_turns(F.col("formatted")) == F.col("source"), F.col("formatted")).otherwise(failure.cast("string"))
    return whole.select("conv_id", checked.alias("formatted"), F.array_compact(learned).alias("loss_parts"))
