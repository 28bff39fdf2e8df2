"""Quality measures against a plain reading of their definitions, and the verdicts."""

from __future__ import annotations

import random
import re
from collections import Counter

from ledgerlens.llm.quality_rules import keep_good_documents, measure_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(covered),
        failed,
    )


def random_text(rng: random.Random) -> str:
    parts = []
    for _ in range(rng.randrange(60)):
        parts.append(rng.choice(["a", "b", "Ä", "x|y", "<b>", "\N{GRINNING FACE}", "c#"]))
        parts.append(rng.choice([" ", "\n", "\t ", "\r\n", "  ", "\x0b", "\N{NO-BREAK SPACE}"]))
    return "".join(parts)


def test_measures_equal_their_definitions(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a b c d e", "a a a a a a", "a b c d e a b c d e", "\n\n", "x\nx\nx\n y"]
    texts += [random_text(rng) for _ in range(300)] + ["w " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = {row[0]: tuple(row[1:]) for row in measure_quality(docs).select("doc_id", *columns).collect()}
    assert got == {i: expected(text) for i, text in enumerate(texts)}


def test_verdicts_and_columns(spark):
    plain = " ".join(f"the word{i} is here" for i in range(30))
    # Invented texts: plain prose, the same with symbols stuck to its words, and a table without stop words.
    texts = [plain, plain.replace(" ", "%%% "), " | ".join(f"cell{i}" for i in range(60)), None]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(0, plain, 0)], "doc_id long, text string, n_words int")
    kept = keep_good_documents(docs)
    assert kept.columns == ["doc_id", "text", "n_words"]
    assert [tuple(row) for row in kept.collect()] == [(0, plain, 0)] * 2
    assert keep_good_documents(docs.limit(0)).count() == 0


def test_texts_in_other_languages_stay(spark):
    """Plain sentences made up for the test."""
    dutch = "Het station ligt niet ver van de oude haven en wie vroeg komt ziet hoe vissers hun netten drogen".split()
    russian = "Старый вокзал стоит недалеко от гавани где рыбаки каждое утро сушат сети и рассказывают друг другу новости".split()
    polish = "Stary dworzec stoi niedaleko portu gdzie rybacy suszą sieci i opowiadają sobie nowiny które nie zawsze są prawdziwe".split()
    texts = [" ".join(f"{word}{i // len(words)}" if i % 7 == 3 else word for i, word in enumerate(words * 4)) for words in (dutch, russian, polish)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    judged = measure_quality(docs).collect()
    assert all(row.n_words >= 50 and not row.failed_rules for row in judged)
    nonsense = spark.createDataFrame([(1, " ".join(f"xq{i}" for i in range(60)))], "doc_id long, text string")
    assert measure_quality(nonsense).first().failed_rules == ["stop_words"]
