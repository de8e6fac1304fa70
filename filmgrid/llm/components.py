"""Connected components of links between ids.

In each round every node moves to the neighbour (or itself) with the smallest
rank, and links are carried over to where their ends moved.  Ranks are the ids
and random numbers in turn: by ids, a group linked to its smallest node becomes
one node at once; by random numbers, any component shrinks by a constant share,
long chains too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmgrid.workspace import land


def connected_components(links: DataFrame) -> DataFrame:
    """Component of each node of ``links`` (columns ``a``, ``b``): ``node`` and ``component``, its smallest node.

    Links may repeat, point either way or join a node to itself; those with a
    null end are left out.  Nodes must be of one type.
    """
    links = land(links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL").distinct(), "links")
    moved = None
    turn = 0
    while moved is None or not links.isEmpty():
        near = links.select(F.col("a").alias("node"), F.col("b").alias("to")).unionAll(links.select("b", "a"))
        near = near.unionAll(near.select("node", F.col("node").alias("to")))
        rank = F.struct((F.xxhash64("to", F.lit(turn)) if turn % 2 else F.lit(0)).alias("rank"), "to")
        step = land(near.groupBy("node").agg(F.min(rank)["to"].alias("to")), "moves")
        moved = step if moved is None else land(
            moved.alias("m")
            .join(step.alias("s"), F.col("m.to") == F.col("s.node"), "left")
            .select("m.node", F.coalesce("s.to", "m.to").alias("to")),
            "moved",
        )
        links = land(
            links.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "links",
        )
        turn += 1
    smallest = moved.groupBy("to").agg(F.min("node").alias("component"))
    return moved.join(smallest, "to").select("node", "component")
