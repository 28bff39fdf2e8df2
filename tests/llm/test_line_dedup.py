"""Shared lines against a plain-Python count over all documents."""

from __future__ import annotations

import random
from collections import defaultdict

from ledgerlens.llm.line_dedup import drop_shared_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs: dict[int, str | None]) -> dict[int, tuple]:
    lines = {i: (text or "").split("\n") for i, text in docs.items()}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for i, own in lines.items():
        for line in own:
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    gone = lambda i, line: len(holders[key(line)]) >= 3 and max(holders[key(line)]) != i
    kept = {i: [line for line in own if not gone(i, line)] for i, own in lines.items()}
    return {i: ("\n".join(kept[i]), len(lines[i]), len(lines[i]) - len(kept[i])) for i in docs}


def result(df) -> dict[int, tuple]:
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in df.collect()}


def test_equals_a_plain_count(spark):
    rng = random.Random(5)
    pool = ["É" * 19, "É" * 20, "é" * 20, "A shared line of text here", " a SHARED line of text here\t", "short", ""]
    pool += [f"line number {i} with some length" for i in range(12)]
    docs = {i: "\n".join(rng.choices(pool, k=rng.randrange(1, 9))) for i in range(60)}
    docs |= {100: None, 101: "", 102: "\n", 103: "a shared line of text here\r\n" * 500}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    assert result(drop_shared_lines(frame)) == expected(docs)


def test_copies_missing_ids_and_clashing_columns(spark):
    shared = "this line stands in several documents"
    rows = [(1, shared, "x"), (1, shared, "x"), (2, shared, "y"), (None, shared, "z")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, h1 string")
    # Two documents and a row without an id: the line is not common enough.
    assert sorted(map(str, drop_shared_lines(frame).select("text", "h1").collect())) == sorted(
        f"Row(text='{shared}', h1='{c}')" for c in "xxyz"
    )
    more = frame.union(spark.createDataFrame([(3, shared, "w")], frame.schema))
    kept = {(r.doc_id, r.h1): r.text for r in drop_shared_lines(more).collect()}
    assert kept == {(1, "x"): "", (2, "y"): "", (3, "w"): shared, (None, "z"): shared}
    assert drop_shared_lines(frame.limit(0)).count() == 0
