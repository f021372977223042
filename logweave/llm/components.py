"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Name the component of every linked node.

    ``links`` has columns ``a`` and ``b`` of one integer type; direction,
    repeats and self-links do not matter.  Returns (node, component) for each
    node with a link to another; component is one of its members.  No links
    give no rows.

    Every round moves each node to the first of its neighbours and itself in
    some order, which shrinks each component by a constant factor, so the
    number of rounds grows with the logarithm of the largest component.  The
    order is by id at first, which contracts a star around its smallest member
    at once, then by a fresh hash in each round, so that no chain is slow.
    Links and moves stay in tables; the driver only asks if links are left.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    moves: list[DataFrame] = []
    while not links.isEmpty():
        def ranked(node: str, turn: int = len(moves)) -> Column:
            rank = F.xxhash64(F.col(node), F.lit(turn)) if turn else F.lit(0).cast("long")
            return F.struct(rank.alias("rank"), F.col(node).alias("id"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = stored(both.groupBy("a").agg(F.min(ranked("b")).alias("near"))
                      .select(F.col("a").alias("node"),
                              F.least(ranked("a"), F.col("near"))["id"].alias("component")),
                      "moves")
        moves.append(move)
        links = stored(links.join(move.toDF("a", "x"), "a").join(move.toDF("b", "y"), "b")
                       .where("x <> y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                       .distinct(), "links")
    if not moves:
        return links.toDF("node", "component")
    named = moves.pop()
    while moves:
        step = moves.pop()
        named = (step.toDF("node", "via").join(named.toDF("via", "end"), "via", "left")
                 .select("node", F.coalesce("end", "via").alias("component")))
    return named
