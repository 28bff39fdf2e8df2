"""Held-out accuracy, batching and odd rows of the language model; all texts are invented."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from ledgerlens.llm.language import BUCKET_BITS, LONGEST, SMOOTHING, identify_languages, learn_languages

SYLLABLES = {
    "en": "the ing tion and er th sh ly ou wh".split(),
    "de": "sch ung der ein ich ü keit ge pf tz".split(),
    "fr": "eau é la que oi è les ment ç un".split(),
}


def sentence(rng: random.Random, language: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(words))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(10)
    rows = [(language, sentence(rng, language, 30)) for language in SYLLABLES for _ in range(40)]
    rows += [(None, "the thing"), ("en", None), ("de", ""), ("fr", "123 !?")]
    model = learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert model.languages == ["de", "en", "fr"]
    held_out = [(i, language, sentence(rng, language, 5)) for i, language in enumerate(list(SYLLABLES) * 60)]
    odd = [(-1, None, None), (-2, None, ""), (-3, None, "12 – ²!"), (-4, "x", "The " * 60_000)]
    docs = spark.createDataFrame([(*row, 7.0) for row in held_out + odd], "doc_id long, lang string, text string, score double")
    found = {row.doc_id: row for row in identify_languages(docs, model).collect()}
    assert sum(found[i].lang_pred == language for i, language, _ in held_out) >= 0.98 * len(held_out)
    assert [found[i].lang_pred for i in (-1, -2, -3, -4)] == ["und", "und", "und", "en"]
    assert all(0 <= row.score <= 1 for row in found.values())
    texts = [text or "" for *_, text in held_out + odd]
    alone = [model.predict([text]) for text in texts]
    assert model.predict(texts)[0] == [names[0] for names, _ in alone]
    assert np.allclose(model.predict(texts)[1], [scores[0] for _, scores in alone], rtol=1e-9)


def grams(text: str) -> list[str]:
    """All n-grams by slicing; marks and the places around a text are spaces."""
    letters = "".join(c if c.isalpha() else " " for c in text.lower())
    padded = " " * (LONGEST - 1) + letters + " " * (LONGEST - 1)
    return [padded[i : i + n] for i in range(len(letters) + LONGEST - 1) for n in range(1, LONGEST + 1)]


def test_probabilities_equal_bayes_over_strings(spark):
    # So few letters that no two n-grams share a bucket.
    rng = random.Random(4)
    text = lambda letters: "".join(rng.choices(letters, k=rng.randrange(1, 12)))
    rows = [("x", text("aab C")) for _ in range(30)] + [("y", text("abbc.")) for _ in range(20)]
    model = learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    counts = {language: Counter(g for name, t in rows if name == language for g in grams(t)) for language in "xy"}
    priors = {language: sum(name == language for name, _ in rows) / len(rows) for language in "xy"}

    def log_probability(language: str, t: str) -> float:
        own = counts[language]
        total = own.total() + SMOOTHING * (1 << BUCKET_BITS)
        return math.log(priors[language]) + sum(math.log((own[g] + SMOOTHING) / total) for g in grams(t))

    texts = [text("abcC .") + "a" for _ in range(50)]
    names, scores = model.predict(texts)
    for t, name, score in zip(texts, names, scores, strict=True):
        x, y = (log_probability(language, t) for language in "xy")
        assert name == ("x" if x >= y else "y")
        assert math.isclose(score, 1 / (1 + math.exp(-abs(x - y))), rel_tol=1e-9)


def test_only_the_most_frequent_languages_are_learned(spark):
    rows = [("a", "one")] * 3 + [("b", "two")] * 2 + [("c", "six")] * 2 + [(None, "ten")] * 9
    labelled = spark.createDataFrame(rows, "lang string, text string")
    assert learn_languages(labelled, most_languages=2).languages == ["a", "b"]
    assert learn_languages(labelled).languages == ["a", "b", "c"]


def test_nothing_learned(spark):
    model = learn_languages(spark.createDataFrame([], "lang string, text string"))
    docs = spark.createDataFrame([("some text",)], "text string")
    assert identify_languages(docs, model).first().lang_pred == "und"
    assert identify_languages(docs.limit(0), model).count() == 0
