"""Streaming jobs over the judge call log: continuous landing and the per-minute budget audit.

Landing appends each attempt once (keys already landed are skipped), so restarts and
re-delivered rows add nothing. The audit keeps a store of distinct attempts partitioned by
hour; a micro-batch recomputes the audit only for the hours its rows can affect (their own
hour, and the next hour for rows in an hour's last minute), so a row that arrives hours late
revises exactly the audit rows whose 60 s window it falls in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tuneval.functions import judge as J
from tuneval.operators import calls as K
from tuneval.plans.judging import land_calls
from tuneval.sources.sinks import append_new, overwrite_partitions
from tuneval.streaming.sources import landing_stream, run_available

STORE_COLUMNS = ["request_id", "attempt", "judge", "ts", "prompt_chars", "max_tokens", "tokens"]
AUDIT = T.StructType([
    T.StructField("request_id", T.StringType()), T.StructField("attempt", T.IntegerType()),
    T.StructField("judge", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("calls_before", T.LongType()), T.StructField("tokens_before", T.LongType()),
    T.StructField("over_budget", T.BooleanType()), T.StructField("hour", T.LongType()),
])


def stream_landing(spark: SparkSession, landing: str, out: str, checkpoint: str,
                   files_per_batch: int | None = 1) -> DataFrame:
    """Land judge call attempts as they arrive (once each), quarantining invalid replies."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        land_calls(batch, out)

    run_available(landing_stream(spark, landing, "judge_calls", files_per_batch), handle, checkpoint,
                  "call_landing")
    return spark.read.schema(K.LANDED).parquet(f"{out}/calls").select(*K.LANDED.fieldNames())


HOUR_US = 3_600_000_000
LAST_MINUTE_US = HOUR_US - 60_000_000


def hour_of(ts: str = "ts"):
    """Hours since the epoch (UTC) of a timestamp column: the audit's partition key."""
    return F.floor(F.unix_micros(ts) / F.lit(HOUR_US)).cast("long")


def in_last_minute(ts: str = "ts"):
    """True for timestamps in the last 60 s of their hour."""
    return F.pmod(F.unix_micros(ts), F.lit(HOUR_US)) >= F.lit(LAST_MINUTE_US)


def affected_hours(attempts: DataFrame) -> list[int]:
    """Hours whose audit a batch can change: each row's hour, and the next hour for rows in an
    hour's last minute (their 60 s window reaches into it). One value per hour, so it stays small."""
    h = hour_of()
    nxt = F.when(in_last_minute(), h + 1)
    hours = attempts.select(F.explode(F.array_compact(F.array(h, nxt))).alias("h")).distinct()
    return sorted(r["h"] for r in hours.collect())


def update_audit(batch: DataFrame, store: str, audit: str, rpm: int, tpm: int, safety: float) -> None:
    """Add a batch's attempts to the store and recompute the audit of the hours they affect.

    The store and the audit are partitioned by hour; only the affected hours, plus the last
    minute of each preceding hour as window context, are read, and only the affected hours of
    the audit are rewritten.
    """
    spark = batch.sparkSession
    attempts = K.distinct_attempts(batch, STORE_COLUMNS).withColumn("hour", hour_of())
    hours = affected_hours(attempts)
    if not hours:
        return
    append_new(attempts, store, K.CALL_KEY, partition_by=["hour"])
    previous = sorted({h - 1 for h in hours} - set(hours))
    rows = (spark.read.schema(attempts.schema).parquet(store)
            .where(F.col("hour").isin(hours) | (F.col("hour").isin(previous) & in_last_minute())))
    result = (K.rolling_usage(rows, rpm, tpm, safety)
              .withColumn("hour", hour_of()).where(F.col("hour").isin(hours)))
    overwrite_partitions(result, audit, ["hour"])


def stream_budget(spark: SparkSession, landing: str, store: str, audit: str, checkpoint: str,
                  rpm: int = J.DEFAULT_RPM, tpm: int = J.DEFAULT_TPM, safety: float = J.DEFAULT_SAFETY,
                  files_per_batch: int | None = 1) -> DataFrame:
    """Keep the per-minute budget audit current while attempts arrive, late ones included."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        update_audit(batch, store, audit, rpm, tpm, safety)

    run_available(landing_stream(spark, landing, "judge_calls", files_per_batch), handle, checkpoint,
                  "call_budget")
    return spark.read.schema(AUDIT).parquet(audit).drop("hour")
