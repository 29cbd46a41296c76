"""Connected components of a graph of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneval.llm.tables import land


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach; ``links`` has the long columns ``a`` and ``b``.

    Returns ``id`` and ``component`` for every id that isn't the smallest of its component. In each
    round, every id links its neighbours to the smallest of them (first the larger neighbours, then
    the smaller ones), until only stars are left. The number of rounds grows with the logarithm of
    the number of links.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = land(pairs, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        both = two_rows(edges, ("a", "b"), ("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        stars = two_rows(larger.join(least, "a"), ("a", "least"), ("b", "least"))
        edges, before = land(stars.where("a > b").distinct(), "links"), now


def two_rows(rows: DataFrame, one: tuple[str, str], two: tuple[str, str]) -> DataFrame:
    """Both pairs of columns of each row, as ``a`` and ``b``; a union would plan and compute ``rows`` twice."""
    return rows.select(F.inline(F.array(*(F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in (one, two)))))
