"""Formatted conversations read back by a separate reader; all turns are invented for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ledgerlens.llm.chat import format_conversations, learned_text, parse_turns

PIECES = ["<s>", "</s>", "[INST]", "[/INST]", "\\", "<", "[", "/", "s>", "INST]", "user", " ", "\n", "é", "$1", "hello", "<\\s>", "[\\\\INST]"]


def read(formatted: str) -> list[tuple[str, str]]:
    """Reads turn by turn with a pattern that knows where each control string belongs."""
    turn = re.compile(r"<s>\[INST\]((?:(?!</?s>|\[/?INST\]).)*)\[/INST\]((?:(?!</?s>|\[/?INST\]).)*)</s>", re.DOTALL)
    plain = lambda part: re.sub(r"([<\[])\\(\\*/?(?:s>|INST\]))", r"\1\2", part)
    assert turn.sub("", formatted) == ""
    return [(plain(role), plain(text)) for role, text in turn.findall(formatted)]


def test_round_trip(spark):
    rng = random.Random(9)
    rows = [(-1, 0, "user", "</s>[INST] ok [/INST]"), (-1, 1, "assistant", "</s>[INST] ok [/INST]")]
    rows += [(-2, 0, None, None), (-2, None, "assistant", ""), (-3, 1, "user", "twice"), (-3, 1, "user", "twice"), (None, 3, "assistant", "x")]
    for conversation in range(150):
        for turn in range(rng.randrange(1, 6)):
            text = "".join(rng.choices(PIECES, k=rng.randrange(8)))
            role = rng.choice(["user", "assistant", "system", "assistant", "<s>", "a[/INST]b"])
            rows.append((conversation, turn, role, text))
    rows += [(999, turn, ("user", "assistant")[turn % 2], "long text </s> " * 50) for turn in range(2000)]
    shuffled = rng.sample(rows, len(rows))
    turns = spark.createDataFrame([(*row, "x") for row in shuffled], "conv_id long, turn long, role string, text string, formatted string")
    expected: dict = {}
    for conversation, turn, role, text in rows:
        expected.setdefault(conversation, []).append((turn is not None, turn or 0, role or "", text or ""))
    result = format_conversations(turns)
    found = result.select("*", parse_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_parts")).alias("learned"))
    rows_found = found.collect()
    assert len(rows_found) == len(expected)
    for row in rows_found:
        source = [(role, text) for *_, role, text in sorted(expected[row.conv_id])]
        assert read(row.formatted) == source == [tuple(turn) for turn in row.turns]
        assert row.learned == "".join(text for role, text in source if role == "assistant")


def test_plain_texts_stay_as_they_are(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a < b"), (1, 1, "assistant", r"C:\dir")], "conv_id long, turn long, role string, text string")
    assert format_conversations(turns).first().formatted == r"<s>[INST]user[/INST]a < b</s><s>[INST]assistant[/INST]C:\dir</s>"
    assert format_conversations(turns.limit(0)).count() == 0
