"""The tree of common beginnings against a plain dictionary of all of them."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerlens.llm import prefix_trie
from ledgerlens.llm.prefix_trie import prefix_tree


def plain_tree(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        turns = tuple((role or "", text or "") for role, text in conversations[conv_id])
        ends[turns].append(conv_id)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
    rows = set()
    for node, own in members.items():
        under = [other for other in members if other[: len(node)] == node]
        children = [other for other in under if len(other) == len(node) + 1]
        leaves = [other for other in under if not any(o != other and o[: len(other)] == other for o in under)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in under if other)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        rows.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children), len(leaves), saved, digest))
    return rows


@pytest.mark.parametrize("first_batch", [2, 10_000])
def test_equals_a_plain_tree(spark, monkeypatch, first_batch):
    monkeypatch.setattr(prefix_trie, "FIRST_BATCH", first_batch)
    monkeypatch.setattr(prefix_trie, "GROWTH", 3)
    rng = random.Random(4)
    # Made-up turns; few different ones, so that many conversations start alike.
    said = [("user", "how are you"), ("user", "hi"), ("assistant", "fine"), (None, None), ("", "a b"), ("a:1", "b"), ("a", "1:b")]
    conversations: dict[int, list[tuple]] = {7: [], 8: []}
    long = [rng.choice(said) for _ in range(37)]
    for i in range(10, 130):
        start = long[: rng.randrange(37)] if i % 2 else [said[0]] * rng.randrange(3)
        conversations[i] = [*start, *(rng.choice(said) for _ in range(rng.randrange(4)))]
    rows = [(conv_id, turn, role, text, b"") for conv_id, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, end binary")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = [tuple(row) for row in prefix_tree(table, ids).collect()]
    expected = plain_tree(conversations)
    assert len(got) == len(expected)
    assert set(got) == expected


def test_few_and_no_conversations(spark):
    table = spark.createDataFrame([(1, None, None, None), (1, 0, "user", "a b"), (1, 0, "user", "a b"), (None, 1, "user", "x")], "conv_id long, turn long, role string, text string")
    assert prefix_tree(table.limit(0)).count() == 0
    alone = prefix_tree(table.filter("conv_id = 1")).collect()
    assert sorted((r.depth, r.parent_conv_id, r.n_convs, r.saved_tokens) for r in alone if r.depth) == [(1, 1, 1, 0), (2, 1, 1, 0), (3, 1, 1, 0)]
    assert prefix_tree(table).filter("depth = 0").first().n_convs == 2
