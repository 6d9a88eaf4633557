"""Connected components of a table of links, by alternating large-star and small-star steps.

Each step points the neighbours of a node at the least node known near it. The links of a
component turn into a star around its least node after a number of steps that grows with the
logarithm of its size. Nodes with very many links are no problem: minima are combined before
the shuffle, and they are joined back to the links by a join whose large keys Spark splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointgrid.session import materialize


def _with_least(links: DataFrame) -> DataFrame:
    """(a, b, least) with the smallest of a and all b beside it."""
    least = links.groupBy(F.col("a").alias("_a")).agg(F.least(F.min("b"), F.col("_a")).alias("least"))
    return links.join(least, F.col("a") == F.col("_a")).select("a", "b", "least")


def components(links: DataFrame) -> DataFrame:
    """One row (node, root) for each node with a link, root being the least node that it reaches.

    links: two columns of one orderable type, a link per row in either direction. Links with a
    null end and links of a node to itself are ignored; repeated ones do no harm.
    """
    a, b = links.columns
    now = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                      .where(f"`{a}` is not null and `{b}` is not null and `{a}` <> `{b}`").distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        small = _with_least(large)
        pointed = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            small.select("a", F.col("least").alias("b")))
        now = materialize(pointed.where("a <> b").distinct(), "links")
