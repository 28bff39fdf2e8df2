"""Benchmark passages in documents against a plain search at every place, and what the masks promise."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from ledgerlens.llm import decontamination
from ledgerlens.llm.decontamination import drop_leaked_documents, find_leaks, masks_for


def plain_leaks(docs: dict[int, str | None], items: dict[int, str | None]) -> set[tuple]:
    words = lambda text: re.findall(r"[^\W_]+", (text or "").lower())
    found = {}
    for doc_id, text in docs.items():
        own = words(text)
        for item_id, passage in items.items():
            item = words(passage)
            length = min(13, len(item))
            if len(item) < 9:
                continue
            for start in range(-len(item), len(own)):
                same = [0 <= start + i < len(own) and own[start + i] == word for i, word in enumerate(item)]
                best = max(sum(same[i : i + length]) for i in range(len(item) - length + 1))
                if best >= 0.8 * length:
                    found[doc_id, item_id] = max(best, found.get((doc_id, item_id), 0))
    return {(*pair, best) for pair, best in found.items()}


@pytest.mark.parametrize(("length", "replaced"), [(15, 3), (13, 2), (12, 2), (11, 2), (10, 2), (9, 1), (8, 0), (5, 0)])
def test_masks_hit_passages_with_replaced_words(length, replaced):
    fits = [{start + i for i, used in enumerate(mask) if used == "1"} for mask in masks_for(length) for start in range(length - len(mask) + 1)]
    for gone in combinations(range(length), replaced):
        assert any(fit.isdisjoint(gone) for fit in fits)


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 0])
def test_equals_a_plain_search(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)]
    items = {i: " ".join(rng.choices(vocabulary, k=rng.choice([9, 13, 20, 40]))) for i in range(12)}
    docs = {}
    for i in range(80):
        text = rng.choices(vocabulary, k=rng.randrange(60))
        if i % 2:
            passage = items[rng.randrange(12)].split()[rng.choice([0, 0, 6]) :]
            # At most every fifth word is replaced, as invented noise.
            for k in range(rng.randrange(5), len(passage), 5 + i % 3):
                passage[k] = "other"
            at = rng.randrange(len(text) + 1)
            text[at:at] = passage
        docs[i] = ", ".join(text).upper() if i % 3 else "\n".join(text)
    docs |= {100: None, 101: "", 102: "w1 " * 60_000, 103: items[3] * 40}
    odd_items = {50: None, 51: "", 52: "too short to tell", 53: items[2].upper() + "!"}
    docs_df = spark.createDataFrame([(i, t, "x") for i, t in [*docs.items(), (None, items[1]), (1, docs[1])]], "doc_id long, text string, hash string")
    items_df = spark.createDataFrame([*items.items(), *odd_items.items()], "item_id long, text string")
    got = find_leaks(docs_df, items_df).collect()
    expected = plain_leaks({i: t for i, t in docs.items() if i != 102}, items)
    assert {tuple(row)[:3] for row in got} == expected and len(got) == len(expected)
    kept = drop_leaked_documents(docs_df, items_df)
    assert kept.columns == docs_df.columns or set(kept.columns) == set(docs_df.columns)
    leaked = {doc_id for doc_id, _, _ in expected}
    assert {r.doc_id for r in kept.collect()} == {None, *docs} - leaked


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a text of its own " * 9)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a text of its own " * 9)], "item_id long, text string")
    assert find_leaks(docs.limit(0), items).count() == find_leaks(docs, items.limit(0)).count() == 0
    assert find_leaks(docs, items).count() == 1


def test_items_without_id(spark):
    passages = [" ".join(f"{name}{i}" for i in range(20)) for name in "abc"]
    docs = spark.createDataFrame([(i, f"before {passage} after") for i, passage in enumerate(passages)], "doc_id long, text string")
    items = spark.createDataFrame([(None, passages[0]), (None, passages[1])], "item_id long, text string")
    assert sorted(map(tuple, find_leaks(docs, items).collect())) == [(0, None, 13, 13), (1, None, 13, 13)]
    assert [r.doc_id for r in drop_leaked_documents(docs, items).collect()] == [2]


def test_short_items_and_scripts_without_spaces(spark):
    ten = [f"t{i}" for i in range(10)]
    items = {1: "what do sparrows eat", 2: "what do red sparrows eat", 3: "one two three four five six seven eight", 4: " ".join(ten)}
    items |= {5: "春眠不覚暁処処聞啼鳥夜来風雨声", 6: "ภาษาไทยเขียนติดกัน"}
    texts = ["What do red sparrows eat?", "so what do sparrows eat", "what do old sparrows eat", "0 one two three four five six seven eight 9", "one two three four five six seven nine"]
    # Every way to replace two of ten words, and the item with its ends cut off.
    changed = [" ".join("x" if i in gone else word for i, word in enumerate(ten)) for gone in combinations(range(10), 2)]
    changed += [" ".join(ten[2:]), " ".join(ten[1:9])]
    texts += ["詩に春眠不覚暁処処聞啼鳥夜去風雨声とある", "春の夜に雨の声を聞く", "ว่าภาษาไทยเขียนติดกันเสมอ"]
    docs = spark.createDataFrame(list(enumerate(texts + changed)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()}
    assert found == {(0, 2), (3, 3), (5, 5), (7, 6)} | {(len(texts) + i, 4) for i in range(len(changed))}


def test_items_of_one_word_on_request(spark):
    docs = spark.createDataFrame([(1, "a rare-word here"), (2, "none")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word"), (2, "a rare")], "item_id long, text string")
    assert find_leaks(docs, items).count() == 0
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items, shortest_item=1).collect()} == {(1, 1), (1, 2)}


def test_passages_repeated_very_often(spark):
    """Comparing all of the text for each repeat would take hours."""
    passage = " ".join(f"p{i}" for i in range(15))
    docs = spark.createDataFrame([(1, f"{passage} and " * 20_000)], "doc_id long, text string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert [tuple(row) for row in find_leaks(docs, items).collect()] == [(1, 1, 13, 13)]
