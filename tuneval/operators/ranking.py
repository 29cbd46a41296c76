"""Ranking operators that stay distributed when one group is huge.

``top_k`` keeps the first k rows per group with ``row_number() <= k``; Spark plans this as a
WindowGroupLimit, so each map task forwards at most k rows per group before the shuffle.

``rank_within`` numbers every row of its group (0..n-1 or 1..n) without sending a group to
one task: rows are range-partitioned by (group, order) so a hot group spreads over many
partitions; each partition numbers its rows locally, and a small table of per-partition group
counts supplies each partition's offset. That table has at most (partitions + groups) rows,
which is what makes broadcasting it safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (which must end in a unique key), ranked 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def rank_within(df: DataFrame, group: list[str], order: list[Column], out: str,
                base: int = 0, partitions: int | None = None) -> DataFrame:
    """Number rows within each group by ``order`` (a total order: end it with a unique key).

    The result column ``out`` runs base..base+n-1 per group, as a long.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(g) for g in group] + list(order)
    # Checkpointed once: the offsets and the rows then read the same materialised ids, and the
    # input (often an aggregate or a join) is not computed a second time for the offsets.
    ordered = (df.repartitionByRange(n, *sort_cols)
               .sortWithinPartitions(*sort_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint())
    counts = ordered.groupBy("_pid", *group).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group, "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), ["_pid", *group])
            .withColumn(out, (F.col("_mid") - F.col("_first") + F.col("_offset") + F.lit(base)).cast("long"))
            .drop("_pid", "_mid", "_first", "_offset"))
