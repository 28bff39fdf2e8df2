"""Trie of the turns that conversations start with in common, as a z-fast trie.

A node of the compacted trie is a beginning at which conversations end or part;
the turns between it and the node above are its edge.  A beginning is named by
a digest of its turns.  Each node is found under one beginning on its edge, its
handle: the one whose length can be divided by the largest power of two.  That
is enough to find, by a binary search over lengths, the deepest node that a
conversation passes, with as many joins as a length has binary digits.

Conversations are inserted in batches, each several times as large as all
before it.  Those that leave the trie on the same edge form a group, which is
sorted and turned into new nodes in one pass.  Since earlier batches are fair
samples, the groups stay small, also below a very common first turn.  At the
end sums over subtrees are gathered and edges are expanded into one node a turn.

Defined cases: turns are ordered by ``turn``, NULL first, and repeated rows all
stay; a NULL role or text is the empty one; rows without ``conv_id`` form one
conversation; no conversations give no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.text import whole_text, words_of
from ledgerlens.session import materialize

ROOT = b""
# Different conversations in the first batch, and how many times as many each later trie has.
FIRST_BATCH = 4096
GROWTH = 16
_IDS_PER_BLOCK = 1 << 16
_NODE = "end binary, depth int, above int, path array<binary>, words array<long>"


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def _beginnings(turns: pd.Series) -> pd.Series:
    """Digests of the first turn, the first two turns and so on."""

    def digests(own: Iterable[bytes]) -> list[bytes]:
        running, found = hashlib.blake2b(digest_size=16), []
        for turn in own:
            running.update(turn)
            found.append(running.digest())
        return found

    return turns.map(digests)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``(conv_id, path, words)``: digests of all beginnings of a conversation and the words up to there."""
    role, text = whole_text(F.col("role")), whole_text(F.col("text"))
    content = F.concat_ws(":", F.octet_length(role).cast("string"), role, text)
    own = turns.select("conv_id", "turn", F.unhex(F.md5(content.cast("binary"))).alias("digest"), F.size(words_of(text)).alias("words"))
    whole = own.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "digest", "words"))).alias("turns"))
    counted = whole.select("conv_id", _beginnings("turns.digest").alias("path"), F.col("turns.words").alias("each"))
    up_to = F.transform("path", lambda _, i: F.aggregate(F.slice("each", 1, i + 1), F.lit(0).cast("long"), lambda n, x: n + x))
    return counted.select("conv_id", "path", up_to.alias("words"))


def _end(path: Column, depth: Column) -> Column:
    """Name of the beginning of so many turns."""
    return F.when(depth == 0, F.lit(ROOT)).otherwise(F.get(path, depth - 1))


def _roundest(above: Column, depth: Column) -> Column:
    """The length over ``above`` and up to ``depth`` that the largest power of two divides."""
    low_bits = F.length(F.bin(above.bitwiseXOR(depth))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", depth, low_bits), low_bits)


def _deepest_nodes(paths: DataFrame, trie: DataFrame) -> DataFrame:
    """``paths`` with ``above``, the depth of the deepest node of the trie that each passes."""
    handles = trie.filter("depth > 0").select(_end(F.col("path"), _roundest(F.col("above"), F.col("depth"))).alias("handle"), "end", "depth", F.col("above").alias("node_above"))
    handles = materialize(handles, "trie-handles")
    low, high = F.col("low"), F.col("high")
    found = paths.withColumns({"low": F.lit(0), "high": F.size("path")})
    longest = paths.agg(F.max(F.size("path"))).first()[0] or 0
    for _ in range(longest.bit_length()):
        probe = F.when(low < high, _roundest(low, high))
        # A handle that fits while its node does not: the path leaves on that node's edge.
        passed = F.coalesce(_end(F.col("path"), F.col("depth")) == F.col("end"), F.lit(False))
        steps = {
            "low": F.when(F.col("depth").isNull(), low).when(passed, F.col("depth")).otherwise(F.col("node_above")),
            "high": F.when(probe.isNull() | passed, high).when(F.col("depth").isNull(), probe - 1).otherwise(F.col("node_above")),
        }
        joined = found.withColumn("handle", _end(F.col("path"), probe)).join(handles, "handle", "left")
        found = joined.select(*paths.columns, *[value.alias(name) for name, value in steps.items()])
    return found.withColumnRenamed("low", "above").drop("high")


def _common(one: list[bytes], other: list[bytes]) -> int:
    return next((i for i, (a, b) in enumerate(zip(one, other, strict=False)) if a != b), min(len(one), len(other)))


def _built_nodes(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of sorted paths, group after group; only the nodes of the current path are held."""
    group, lowest, path, words, open_depths = None, 0, [], [], []
    closed: list[tuple] = []

    def close_below(depth: int) -> None:
        """Closes the nodes deeper than ``depth``, where the next path turns off."""
        while open_depths and open_depths[-1] > depth:
            own = open_depths.pop()
            above = max(open_depths[-1] if open_depths else lowest, depth)
            closed.append((path[own - 1], own, above, path[:own], words[:own]))
        if depth > (open_depths[-1] if open_depths else lowest):
            open_depths.append(depth)

    def taken() -> pd.DataFrame:
        table = pd.DataFrame(closed, columns=["end", "depth", "above", "path", "words"])
        closed.clear()
        return table

    for batch in batches:
        for branch, above, next_path, next_words in zip(batch["branch"], batch["above"], batch["path"], batch["words"], strict=True):
            next_path = list(next_path)
            if branch != group:
                close_below(0)
                group, lowest = branch, int(above)
                open_depths.clear()
            else:
                close_below(_common(path, next_path))
            path, words = next_path, next_words
            if not open_depths or open_depths[-1] < len(path):
                open_depths.append(len(path))
        yield taken()
    close_below(0)
    yield taken()


def _insert(trie: DataFrame, paths: DataFrame) -> DataFrame:
    """The trie with more paths; nodes on whose edge none of them leaves stay as they are."""
    branch = F.get("path", F.col("above")).alias("branch")
    placed = _deepest_nodes(paths, trie).filter(F.size("path") > F.col("above"))
    leaving = materialize(placed.select(branch, "above", "path", "words"), "trie-leaving")
    edges = trie.withColumn("branch", branch)
    touched = leaving.select("branch").distinct()
    members = leaving.union(edges.join(touched, "branch", "left_semi").select("branch", "above", "path", "words"))
    ordered = members.repartition("branch").sortWithinPartitions("branch", "path")
    # The root has no edge and so no branch; it always stays.
    untouched = edges.join(touched, "branch", "left_anti").drop("branch")
    return materialize(untouched.unionByName(ordered.mapInPandas(_built_nodes, _NODE)), "trie")


def build_trie(paths: DataFrame) -> DataFrame:
    """Nodes ``(end, depth, above, path, words)`` of the compacted trie of different paths.

    ``above`` is the depth of the node above; the root is always there.
    """
    spark = paths.sparkSession
    trie = spark.createDataFrame([(ROOT, 0, 0, [], [])], _NODE)
    total = paths.count()
    sizes = [total]
    while sizes[-1] > FIRST_BATCH:
        sizes.append(sizes[-1] // GROWTH)
    # Digests are as good as random, so each batch is a fair sample.
    place = F.conv(F.substring(F.hex("end"), 1, 12), 16, 10).cast("double") / float(1 << 48)
    taken = 0.0
    for size in reversed(sizes):
        share = size / total if total else 1.0
        # Places lie below 1, and the last share is 1 exactly.
        trie = _insert(trie, paths.filter((place >= taken) & (place < share)).select("path", "words"))
        taken = share
    return trie


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Sums of ``n``, ``total``, ``edge`` and ``leaf`` and the smallest ``first_id`` over each node's subtree.

    Every step doubles how far down a node's sums reach.
    """
    merged = {"n": F.sum, "total": F.sum, "edge": F.sum, "leaf": F.sum, "first_id": F.min}
    reach = materialize(nodes.select("end", F.col("parent").alias("jump"), *merged), "trie-sums")
    while not reach.filter(F.col("jump").isNotNull()).isEmpty():
        below = reach.filter(F.col("jump").isNotNull()).groupBy("jump").agg(*[how(name).alias(f"more_{name}") for name, how in merged.items()])
        higher = reach.select(F.col("end").alias("jump"), F.col("jump").alias("next_jump"))
        both = reach.join(below.withColumnRenamed("jump", "end"), "end", "left").join(higher, "jump", "left")
        added = [(F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name) for name in merged if name != "first_id"]
        reach = materialize(both.select("end", F.col("next_jump").alias("jump"), *added, F.least("first_id", "more_first_id").alias("first_id")), "trie-sums")
    return reach.drop("jump")


def _id_digests(members: DataFrame) -> DataFrame:
    """``(end, ends_sha256)``: SHA-256 of the ids of the conversations that end at a node, in ascending order."""

    def digests(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end, running = None, hashlib.sha256()
        for batch in batches:
            done = []
            for own, ids in zip(batch["end"], batch["ids"], strict=True):
                if own != end:
                    if end is not None:
                        done.append((end, running.hexdigest()))
                    end, running = own, hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["end", "ends_sha256"])
        if end is not None:
            yield pd.DataFrame([(end, running.hexdigest())], columns=["end", "ends_sha256"])

    block = F.floor(F.col("conv_id") / _IDS_PER_BLOCK).alias("block")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    blocks = members.filter(F.col("conv_id").isNotNull()).groupBy("end", block).agg(ids)
    return blocks.repartition("end").sortWithinPartitions("end", "block").mapInPandas(digests, "end binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every different beginning of the conversations, the empty one included.

    ``conv_id`` is the smallest conversation that starts with it, ``n_convs`` counts
    them and ``ends_sha256`` covers the ids of those that end there.  ``parent_conv_id``
    is the ``conv_id`` of the beginning one turn shorter, ``n_children`` counts those one
    turn longer and ``n_leaves`` those that nothing continues.  ``saved_tokens`` sums,
    over all beginnings from there on, the words of their last turn for every
    conversation but the first.  ``conversations`` names conversations that may have no turns.
    """
    paths = conversation_paths(turns)
    if conversations is not None:
        empty = conversations.select("conv_id").distinct().join(turns.select("conv_id").distinct(), "conv_id", "left_anti")
        paths = paths.unionByName(empty.select("conv_id", F.array().cast("array<binary>").alias("path"), F.array().cast("array<long>").alias("words")))
    paths = materialize(paths.withColumn("end", _end(F.col("path"), F.size("path"))), "trie-conversations")
    ends = paths.groupBy("end").agg(F.count("*").alias("n"), F.min("conv_id").alias("first_id"), F.first("path").alias("path"), F.first("words").alias("words"))
    ends = materialize(ends, "trie-paths")
    trie = build_trie(ends.select("end", "path", "words"))
    up_to = lambda depth: F.when(depth <= 0, F.lit(0).cast("long")).otherwise(F.get("words", depth - 1))
    depth, above = F.col("depth"), F.col("above")
    nodes = trie.withColumn("parent", F.when(depth > 0, _end(F.col("path"), above)))
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("end")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "end", "left").join(ends.select("end", "n", "first_id"), "end", "left")
    own = {
        "n_children": F.coalesce("n_children", F.lit(0)).cast("long"),
        "total": F.coalesce(F.col("n") * up_to(depth), F.lit(0)),
        "n": F.coalesce("n", F.lit(0)),
        "edge": up_to(depth) - up_to(above),
        "leaf": F.col("n_children").isNull().cast("long"),
    }
    nodes = materialize(nodes.withColumns(own), "trie-nodes")
    sums = _subtree_sums(nodes)
    of_parent = sums.select(F.col("end").alias("parent"), F.col("first_id").alias("of_parent"))
    whole = nodes.select("end", "parent", "depth", "above", "words", "n_children").join(sums, "end").join(of_parent, "parent", "left").join(_id_digests(paths.select("conv_id", "end")), "end", "left")
    on_edge = F.when(depth == 0, F.array(F.lit(0))).otherwise(F.sequence(above + 1, depth))
    at = F.col("at")
    earlier = up_to(at - 1)
    expanded = whole.filter("n > 0").withColumn("at", F.explode(on_edge)).select(
        F.col("first_id").alias("conv_id"),
        at.cast("long").alias("depth"),
        F.when(at == above + 1, F.col("of_parent")).when(at > 0, F.col("first_id")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"),
        F.when(at == depth, F.col("n_children")).otherwise(1).alias("n_children"),
        F.col("leaf").alias("n_leaves"),
        (F.col("total") - F.col("n") * earlier - F.col("edge") + F.when(at > 0, earlier - up_to(above)).otherwise(0)).alias("saved_tokens"),
        F.coalesce(F.when(at == depth, F.col("ends_sha256")), F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
    return expanded
