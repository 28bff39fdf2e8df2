"""Connected components of an edge table, by repeated contraction.

In every round each node joins the neighbour that comes first in an order made
anew for the round; edges are then drawn between the chosen nodes.  The number
of nodes that still have edges falls by a constant factor per round, for chains
and stars alike, and only minima are gathered per node, never its neighbours.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges``, whose columns ``a`` and ``b`` are long.

    Nodes have the same root exactly if they are connected.  Which of its nodes
    is the root of a component is not specified.  Self-links, repeated links
    and either direction are fine; no links give an empty table.
    """
    both_ways = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
    live = materialize(both_ways.filter("a != b").distinct(), "component-edges")
    rounds: list[DataFrame] = []
    while not live.isEmpty():
        mask = F.lit(random.Random(len(rounds)).getrandbits(63))

        def order(node: Column, mask: Column = mask) -> Column:
            """A one-to-one change of node numbers that undoes itself."""
            return node.bitwiseXOR(mask)

        first = F.least(order(F.col("a")), F.min(order(F.col("b"))))
        chosen = materialize(live.groupBy("a").agg(order(first).alias("chosen")), "component-round")
        rounds.append(chosen)
        of_a = chosen.select("a", F.col("chosen").alias("new_a"))
        of_b = chosen.select(F.col("a").alias("b"), F.col("chosen").alias("new_b"))
        moved = live.join(of_a, "a").join(of_b, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        live = materialize(moved.filter("a != b").distinct(), "component-edges")
    if not rounds:
        return live.select(F.col("a").alias("node"), F.col("b").alias("root"))
    # Follow the choices from the last round back to the first, which knows every node.
    roots = rounds.pop().select(F.col("a").alias("node"), F.col("chosen").alias("root"))
    while rounds:
        earlier = rounds.pop().select(F.col("a").alias("start"), "chosen")
        followed = earlier.join(roots, earlier["chosen"] == roots["node"], "left")
        roots = followed.select(F.col("start").alias("node"), F.coalesce("root", "chosen").alias("root"))
    return materialize(roots, "component-roots")
