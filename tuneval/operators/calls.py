"""Judge call operators: attempt landing, reply status, and the per-minute budget audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tuneval.functions import judge as J
from tuneval.functions.replies import reply_check
from tuneval.operators.dedupe import drop_copies

CALL_KEY = ["request_id", "attempt"]
MINUTE_US = 60_000_000

LANDED = T.StructType([
    T.StructField("request_id", T.StringType()), T.StructField("attempt", T.IntegerType()),
    T.StructField("run_id", T.StringType()), T.StructField("row_id", T.LongType()),
    T.StructField("metric", T.StringType()), T.StructField("judge", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("error_class", T.StringType()), T.StructField("tokens_used", T.LongType()),
])
LANDED_STORED = T.StructType(LANDED.fields + [T.StructField("reply", T.StringType())])


def distinct_attempts(judge_calls: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (request_id, attempt) with the key and ``columns`` (all when None).

    Rows equal in that key are identical copies, so projecting first and then dropping copies
    reads only the needed columns.
    """
    cols = [*CALL_KEY, *[c for c in (columns or judge_calls.columns) if c not in CALL_KEY]]
    return drop_copies(judge_calls.select(*cols))


def with_reply_status(calls: DataFrame) -> DataFrame:
    """Add ``extracted``, ``check`` and ``status``: error, text, valid or invalid.

    Only attempts with a reply and a requested schema reach the Python parser; errors and
    free-text replies are decided by JVM expressions.
    """
    needs_parse = F.col("reply").isNotNull() & F.col("schema_name").isNotNull()
    out = (calls.withColumn("extracted", J.extract_json("reply"))
           .withColumn("check", F.when(needs_parse, reply_check("extracted", "schema_name"))))
    status = (F.when(F.col("error").isNotNull(), F.lit("error"))
              .when(F.col("schema_name").isNull(), F.lit("text"))
              .when(F.col("check.parses") & F.col("check.schema_ok"), F.lit("valid"))
              .otherwise(F.lit("invalid")))
    return out.withColumn("status", status)


def land(calls: DataFrame) -> DataFrame:
    """Landed attempts: status, error class and effective token usage next to the call facts,
    with the raw reply kept for inspecting quarantined attempts."""
    cols = ["run_id", "row_id", "metric", "judge", "ts", "tokens", "prompt_chars", "max_tokens",
            "schema_name", "reply", "error"]
    checked = with_reply_status(distinct_attempts(calls, cols))
    return checked.select(
        "request_id", "attempt", "run_id", "row_id", "metric", "judge", "ts", "status",
        J.error_class("error").alias("error_class"), J.tokens_used().alias("tokens_used"), "reply")


def rolling_usage(calls: DataFrame, rpm: int = J.DEFAULT_RPM, tpm: int = J.DEFAULT_TPM,
                  safety: float = J.DEFAULT_SAFETY) -> DataFrame:
    """For every attempt: calls and tokens of the same judge in the 60 s before it.

    The window holds attempts with ts in (ts - 60 s, ts), plus attempts at the same ts with a
    smaller (request_id, attempt). Instead of one window per judge (one judge can carry most
    of the traffic), rows are bucketed by (judge, minute): each attempt is emitted into its own
    minute and, as context, into the next one, so bucket m covers every window ending in m.
    A single shuffle by (judge, minute) then serves the removal of landed copies and both
    windows (the second is partitioned by a superset of the first's keys).
    """
    limit = J.budget_limit(tpm, safety)
    us = F.unix_micros("ts")
    minute = F.floor(us / F.lit(MINUTE_US))
    buckets = F.explode(F.array(F.struct(minute.alias("m"), F.lit(True).alias("own")),
                                F.struct((minute + 1).alias("m"), F.lit(False).alias("own"))))
    rows = (calls.select(*CALL_KEY, "judge", "ts", "prompt_chars", "max_tokens", "tokens")
            .withColumn("_us", us).withColumn("_b", buckets)
            .select("*", F.col("_b.m").alias("_m"), F.col("_b.own").alias("_own")).drop("_b")
            .repartition("judge", "_m").distinct()
            .withColumn("u", J.tokens_used()).withColumn("e", J.estimated_tokens()))
    span = Window.partitionBy("judge", "_m").orderBy("_us").rangeBetween(-(MINUTE_US - 1), 0)
    peers = (Window.partitionBy("judge", "_m", "_us").orderBy(*CALL_KEY)
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    counted = (rows.withColumn("_n", F.count(F.lit(1)).over(span))
               .withColumn("_t", F.sum("u").over(span))
               .where(F.col("_own"))
               .withColumn("_pn", F.count(F.lit(1)).over(peers))
               .withColumn("_pt", F.sum("u").over(peers)))
    calls_before = (F.col("_n") - F.col("_pn")).cast("long")
    tokens_before = F.coalesce(F.col("_t") - F.col("_pt"), F.lit(0)).cast("long")
    return counted.select(
        *CALL_KEY, "judge", "ts", calls_before.alias("calls_before"), tokens_before.alias("tokens_before"),
        ((calls_before >= F.lit(rpm)) | (tokens_before + F.col("e") > F.lit(limit))).alias("over_budget"))
