"""Streaming upkeep of the scores table and the per-run, per-metric summary.

Each micro-batch of metric attempts is merged into the bucketed scores table. The summary
keeps, per (run, metric), the sum of effective scores, their count and the passing count;
a batch changes it only by the difference between the touched keys' effective scores before
and after the merge, so no micro-batch rescans the scores table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tuneval.operators.scores import DEFAULT_THRESHOLD, run_thresholds
from tuneval.plans.checkpoints import DEFAULT_BUCKETS, scores_table, upsert
from tuneval.sources.sinks import existing_table
from tuneval.streaming.sources import landing_stream, run_available

SUMMARY_STATE = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("metric", T.StringType()),
    T.StructField("score_sum", T.DoubleType()), T.StructField("n", T.LongType()),
    T.StructField("n_pass", T.LongType()),
])


def stream_scores(spark: SparkSession, landing: str, table: str, checkpoint: str,
                  buckets: int = DEFAULT_BUCKETS, files_per_batch: int | None = 1) -> DataFrame:
    """Upsert every landed metric attempt into the scores table; return the table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, table, buckets)

    run_available(landing_stream(spark, landing, "metric_scores", files_per_batch), handle, checkpoint,
                  "scores_upsert")
    return scores_table(spark, table)


def summary_deltas(before: DataFrame, after: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (run, metric): change in score sum, count and passing count caused by one merge."""
    key = ["run_id", "row_id", "metric"]
    b = before.select(*key, F.col("score").alias("old"))
    a = after.select(*key, F.col("score").alias("new"))
    t = F.coalesce(F.col("t"), F.lit(DEFAULT_THRESHOLD))
    changed = (a.join(b, key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
               .join(run_thresholds(runs), "run_id", "left"))

    def passes(c: str):
        return F.when(F.col(c) >= t, 1).otherwise(0)

    return changed.groupBy("run_id", "metric").agg(
        F.sum(F.coalesce(F.col("new"), F.lit(0.0)) - F.coalesce(F.col("old"), F.lit(0.0))).alias("score_sum"),
        F.sum(F.col("new").isNotNull().cast("long") - F.col("old").isNotNull().cast("long")).alias("n"),
        F.sum(passes("new") - passes("old")).cast("long").alias("n_pass"))


def merge_batch(batch: DataFrame, batch_id: int, runs: DataFrame, table: str, state: str,
                buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge a batch into the scores table and store what it changes in the summary.

    The change is stored under the batch's id before the table is touched. A batch that was
    stopped anywhere and is repeated finds its change there and keeps it: compared with a table
    that already has some of the batch, the change would come out too small.
    """
    spark = batch.sparkSession
    own = f"{state}/batch={batch_id}"

    def store_change(before: DataFrame, after: DataFrame) -> None:
        stored = existing_table(spark, own, spark.createDataFrame([], SUMMARY_STATE))
        if stored is None or stored.isEmpty():
            # One row per run and metric at most, in one file, which is there as a whole or not at all.
            change = summary_deltas(before, after, runs).select(*SUMMARY_STATE.fieldNames())
            change.repartition(1).write.mode("overwrite").parquet(own)

    upsert(batch, table, buckets, store_change)


def summary_view(spark: SparkSession, state: str) -> DataFrame:
    """The sum of all batches' changes: mean, pass rate and count per run and metric with a score."""
    none = spark.createDataFrame([], SUMMARY_STATE)
    changes = existing_table(spark, state, none)
    s = ((none if changes is None else changes).groupBy("run_id", "metric")
         .agg(F.sum("score_sum").alias("score_sum"), F.sum("n").alias("n"), F.sum("n_pass").alias("n_pass"))
         .where(F.col("n") > 0))
    return s.select("run_id", "metric", (F.col("score_sum") / F.col("n")).alias("avg_score"),
                    (F.col("n_pass") / F.col("n")).alias("pass_rate"), "n")


def stream_summary(spark: SparkSession, landing: str, runs: DataFrame, table: str, state: str,
                   checkpoint: str, buckets: int = DEFAULT_BUCKETS, files_per_batch: int | None = 1) -> DataFrame:
    """Keep the scores table and the metric summary current as attempts land; return the summary."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, runs, table, state, buckets)

    run_available(landing_stream(spark, landing, "metric_scores", files_per_batch), handle, checkpoint,
                  "metric_summary")
    return summary_view(spark, state)
