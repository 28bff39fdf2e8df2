"""Rule-based quality filter: a table of thresholds compiled into Spark expressions.

Every document gets its measures (length, symbols, stop words, repeated lines
and passages) and a verdict.  All of it is column expressions over the row
itself: there is no shuffle and no user function, so the cost is one scan.

Defined cases: stop words are looked for in texts of mostly Latin letters only;
a NULL text counts as empty; an empty text has zero for every
measure and is not kept; repeated rows are judged one by one; other columns of
the input pass through unless they carry the name of a result column, which
then holds the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import SPACE_CLASS, let, whole_text, words_of

# Frequent short words of English, German, French, Spanish, Dutch, Italian, Portuguese, Swedish, Danish, Polish and Turkish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "als auch auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "au aux ce dans de du elle en est et il la le les par pas pour que qui sur un une "
    "al con del el es esta los más no para por se su y "
    "aan dat een het met niet op te van voor zijn che della di non per sono um uma não os em do da "
    "att av det för inte jag och som till af ikke og til jest na nie się że w z bir bu ile için ve"
).split()
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A document passes if ``measure`` lies within the bounds that are set.

    The rule applies to documents of at least ``from_words`` words; ratios of
    very short texts say little.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


BASE_RULES = (
    Rule("too_few_words", "n_words", least=10),
    Rule("repeated_passages", "repeated_word_ratio", most=0.2),
)
RULES = (
    Rule("word_length", "mean_word_length", least=2, most=20),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("stop_words", "stop_word_ratio", least=0.01, from_words=50),
    Rule("repeated_lines", "repeated_line_ratio", most=0.5),
)


def repeated_words(words: Column) -> Column:
    """How many words lie in a five-word window that occurs at least twice in ``words``.

    Windows are compared by a 64-bit hash.  Equal hashes are found by sorting,
    so a text of n words costs n log n at most; texts without a repeated
    window, the usual case, skip the sort.
    """

    def covered(windows: Column) -> Column:
        keyed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(pairs: Column) -> Column:
            def twin(pair: Column, k: Column) -> Column:
                before = F.when(k > 0, F.get(pairs, k - 1)["h"])
                after = F.get(pairs, k + 1)["h"]
                return before.eqNullSafe(pair["h"]) | after.eqNullSafe(pair["h"])

            return F.sort_array(F.transform(F.filter(pairs, twin), lambda pair: pair["i"]))

        def union_length(at: Column) -> Column:
            reach = F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW))))
            return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

        return let(let(keyed, starts), union_length)

    def paired(left: Column, right: Column, ahead: int) -> Column:
        """Hash of each element with the one ``ahead`` places on; the last ``ahead`` have none."""
        shifted = F.slice(right, ahead + 1, F.size(right))
        return F.zip_with(left, shifted, lambda a, b: F.xxhash64(a, b))

    # Hashes of one word make those of two, then four, then five words.
    one = F.transform(words, lambda word: F.xxhash64(word))
    five = let(one, lambda h1: paired(let(paired(h1, h1, 1), lambda h2: paired(h2, h2, 2)), h1, 4))
    hashes = F.slice(five, 1, F.size(words) - (WINDOW - 1))
    some = let(
        hashes,
        lambda windows: F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered(windows)),
    )
    return F.when(F.size(words) > WINDOW, some).otherwise(0).cast("long")


def _measures(text: Column, words: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE_CLASS}]"))
    measures = {
        "n_words": F.size(words),
        "n_chars": F.char_length(text),
        "n_bytes": F.octet_length(text),
        "word_chars": F.char_length(F.regexp_replace(text, f"[{SPACE_CLASS}]+", "")),
        "n_symbols": F.char_length(text) - F.char_length(F.regexp_replace(text, f"{SYMBOLS}+", "")),
        "n_lines": F.size(lines),
        "n_dup_lines": let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        "n_repeat_words": repeated_words(words),
    }
    return F.struct(*(value.cast("long").alias(name) for name, value in measures.items()))


def _ratio(measures: Column, name: str) -> Column:
    """The value that a rule tests, from the counted measures of a text."""
    parts = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "stop_word_ratio": ("n_stop_words", "n_words"),
        "repeated_line_ratio": ("n_dup_lines", "n_lines"),
        "repeated_word_ratio": ("n_repeat_words", "n_words"),
    }
    if name not in parts:
        return measures[name]
    above, below = parts[name]
    ratio = F.try_divide(measures[above], measures[below])
    # Latin letters take one byte and a few more for accents; other scripts, whose stop words are not listed, take two or more.
    latin = 2 * measures["n_bytes"] < 3 * measures["n_chars"]
    return F.when(latin, ratio) if name == "stop_word_ratio" else ratio


def compile_rules(rules: tuple[Rule, ...], measures: Column) -> Column:
    """The names of the rules that a measured text fails, as an array."""
    failures = []
    for rule in rules:
        value = _ratio(measures, rule.measure)
        fails = F.lit(False)
        if rule.least is not None:
            fails = fails | (value < rule.least)
        if rule.most is not None:
            fails = fails | (value > rule.most)
        applies = measures["n_words"] >= rule.from_words
        failures.append(F.when(applies & F.coalesce(fails, F.lit(False)), F.lit(rule.name)))
    return F.array_compact(F.array(*failures))


def text_quality(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """A struct of the measures of a text, ``base_failed``, ``failed_rules`` and ``kept``.

    Words and measures are computed once in it, wherever Spark evaluates it.
    """

    def judged(measures: Column) -> Column:
        base, further = compile_rules(BASE_RULES, measures), compile_rules(rules, measures)
        kept = (F.size(base) == 0) & (F.size(further) == 0)
        return F.struct(
            measures.alias("measures"), (F.size(base) > 0).alias("base_failed"), further.alias("failed_rules"), kept.alias("kept")
        )

    return let(let(whole_text(text), lambda whole: let(words_of(whole), lambda words: _measures(whole, words))), judged)


def measure_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the measures, ``base_failed``, ``failed_rules`` and ``kept`` to every document.

    ``rules`` is the table of thresholds beyond ``BASE_RULES``, which always apply.
    """
    judged = docs.withColumn("__quality", text_quality(F.col("text"), rules))
    measures = judged.schema["__quality"].dataType["measures"].dataType.names
    columns = {name: F.col(f"__quality.measures.{name}") for name in measures}
    columns |= {name: F.col(f"__quality.{name}") for name in ("base_failed", "failed_rules", "kept")}
    return judged.withColumns(columns).drop("__quality")


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    return docs.filter(text_quality(F.col("text"), rules)["kept"])
