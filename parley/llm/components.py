"""Connected components of a graph held in a DataFrame.

Links are kept as (node, smaller node). Each round first moves every link to the
smallest node known around its lower end, then joins all lower ends of a node to
the smallest of them. Both steps keep components whole and flatten their trees,
so the number of rounds grows with the logarithm of the longest chain. After each
round the links are cut off from their lineage in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.texts import checkpointed, join_hot


def _to_smallest_around(links: DataFrame) -> DataFrame:
    ends = links.unionAll(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    around = ends.groupBy(F.col("node").alias("low")).agg(F.least(F.min("low"), F.first("node")).alias("least"))
    return join_hot(links, around, "low").select("node", F.col("least").alias("low")).distinct()


def _join_lower_ends(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = join_hot(links, least, "node").select(F.col("low").alias("node"), F.col("least").alias("low")).where("node > low")
    return moved.unionAll(least.select("node", F.col("least").alias("low"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``edges`` has two columns of ids of one orderable type; direction, repeats and
    loops do not matter and NULL ends are ignored. Nodes without a link to another
    node are left out, so an empty graph gives no rows.
    """
    first, second = (F.col(c) for c in edges.columns)
    links = edges.where(first.isNotNull() & second.isNotNull() & (first != second))
    links = checkpointed(links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("low")).distinct())
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first())
        if state == before or not state[0]:
            roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            return links.select("node", F.col("low").alias("component")).unionAll(roots)
        before = state
        links = checkpointed(_join_lower_ends(_to_smallest_around(links)))
