"""Scores kept current from the judges' replies while these arrive in the call log.

Spark keeps one small record per run, case and metric in its state store: the latest valid reply so far
by time of the call. A reply that arrives late is compared with that record alone, however old it is, and
a repeated one changes nothing. Each batch writes the scores that it may have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneval.operators.scores import SCORE_KEY
from tuneval.plans.recorded import CALL_COLUMNS, scores_from_replies
from tuneval.streaming.sources import landing_stream

SCORES = "run_id string, row_id long, metric string, score double, request_id string, status string"


def current_scores(spark: SparkSession, out: str) -> DataFrame:
    """The scores as of the last finished batch: for each key, what the latest batch wrote."""
    changes = spark.read.schema(SCORES + ", batch long").parquet(out)
    values = ("score", "request_id", "status")
    latest = changes.groupBy(*SCORE_KEY).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
    return latest.select(*SCORE_KEY, *(F.col(f"latest.{c}").alias(c) for c in values))


def stream_reply_scores(spark: SparkSession, landing: str, metric_defs: DataFrame, out: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Process the judge calls that have landed since the last start; return all current scores.

    Equal to scores rebuilt from the whole log, in whatever order and batches it arrived.
    """
    def write(changed: DataFrame, batch: int) -> None:
        # A batch that is repeated after a stop replaces its own folder.
        changed.write.mode("overwrite").parquet(f"{out}/batch={batch}")

    calls = landing_stream(spark, landing, "judge_calls", files_per_batch).select(*CALL_COLUMNS)
    (scores_from_replies(calls, metric_defs).writeStream.queryName("reply_scores").outputMode("update").foreachBatch(write)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return current_scores(spark, out)
