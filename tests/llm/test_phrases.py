"""Phrase mining against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from ledgerlens.llm import phrases
from ledgerlens.llm.phrases import mine_phrases


def plain_phrases(docs: list[tuple], most: int, min_count: int) -> set[tuple]:
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(upper)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        subsumed = {part for p, a in candidates.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        scored = []
        for p, a in candidates.items():
            if p not in subsumed:
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return found


def made_up_texts() -> list[tuple]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["É", "é", "A", "a", "x-y", "‘q’", "(z)", "𝔘"]
    fixed = ["new york city", "ad hoc", "a b a b a", "New York"]
    docs: list[tuple] = [("en", "new york x " * 30), (None, None), ("en", ""), ("de", " . ,\n"), ("de", "Einmal")]
    for i in range(300):
        pieces = [" ".join(rng.choices([*words, *fixed], k=rng.randrange(9))) for _ in range(rng.randrange(6))]
        docs.append((rng.choice(["en", "en", "fr", None]), "".join(p + rng.choice([". ", ",", "\n", "\r\n", "!?", " \t", "\x0b"]) for p in pieces)))
    return docs


def test_equals_a_plain_count(spark, monkeypatch):
    docs = made_up_texts()
    table = spark.createDataFrame([(lang, text, 1) for lang, text in docs], "lang string, text string, n long")
    expected = plain_phrases(docs, 15, 3)
    assert {tuple(row) for row in mine_phrases(table, 15, 3).collect()} == expected
    assert len(expected) == 42
    # Tasks that pass their stripes on after every few words, also within a text, and wide stripes.
    monkeypatch.setattr(phrases, "HELD_WORDS", 50)
    monkeypatch.setattr(phrases, "WIDE", 2)
    assert {tuple(row) for row in mine_phrases(table.repartition(2), 15, 3).collect()} == expected


def test_no_phrases(spark):
    table = spark.createDataFrame([("en", "one two"), ("en", None)], "lang string, text string")
    assert mine_phrases(table, 5).count() == mine_phrases(table.limit(0), 5).count() == 0
    repeated = spark.createDataFrame([("en", "ha " * 12)], "lang string, text string")
    # Eleven pairs and ten triples of the same word; the triples take the pair with them.
    assert [tuple(row) for row in mine_phrases(repeated, 5).collect()] == [("en", 1, "ha ha ha", 10, 12, 11, 12, 757575)]
