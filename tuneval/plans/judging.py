"""Judge call jobs: request costs, reply clean-up and validation, errors, budgets, usage, landing.

judge_calls is the largest table. Every job here first reduces it to one row per
(request_id, attempt) and then works with keyed aggregates or bucketed windows; the only
Python is the strict JSON check on replies that asked for a schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneval.functions import judge as J
from tuneval.functions.replies import reply_check
from tuneval.operators import calls as K
from tuneval.operators.scores import CORRECTNESS
from tuneval.session import work_dir
from tuneval.sources.sinks import append_new, read_back
from tuneval.sources.tables import Tables


def _attempts(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Distinct attempts with only ``columns`` besides the key, so the scan reads only those."""
    return K.distinct_attempts(Tables(spark, root).judge_calls, list(columns))


def build_judge_requests(spark: SparkSession, root: str, tpm: int = J.DEFAULT_TPM,
                         safety: float = J.DEFAULT_SAFETY) -> DataFrame:
    """Per judge request: estimated token cost, JSON mode, temperature 0 and whether it can ever fit."""
    first = F.min(F.struct("attempt", "run_id", "row_id", "metric", "purpose", "prompt_chars",
                           "max_tokens", "schema_name")).alias("f")
    req = Tables(spark, root).judge_calls.groupBy("request_id").agg(first)
    est = J.estimated_tokens(F.col("f.prompt_chars"), F.col("f.max_tokens"))
    return req.select(
        "request_id", F.col("f.run_id").alias("run_id"), F.col("f.row_id").alias("row_id"),
        F.col("f.metric").alias("metric"), F.col("f.purpose").alias("purpose"),
        est.alias("estimated_tokens"), F.col("f.schema_name").isNotNull().alias("json_mode"),
        F.lit(0.0).alias("temperature"), (est <= F.lit(J.budget_limit(tpm, safety))).alias("fits_budget"))


def extract_json(spark: SparkSession, root: str) -> DataFrame:
    """The JSON part of each raw judge reply."""
    a = _attempts(spark, root, "reply").where(F.col("reply").isNotNull())
    return a.select("request_id", "attempt", J.extract_json("reply").alias("extracted"))


def repair_json(spark: SparkSession, root: str) -> DataFrame:
    """Extracted replies re-serialised when they parse (raw control characters allowed), else kept."""
    a = _attempts(spark, root, "reply").where(F.col("reply").isNotNull())
    checked = a.select("request_id", "attempt", reply_check(J.extract_json("reply"), F.lit(None)).alias("c"))
    return checked.select("request_id", "attempt", F.col("c.parses").alias("parses"),
                          F.col("c.repaired").alias("repaired"))


def validate_replies(spark: SparkSession, root: str) -> DataFrame:
    """Each reply checked against the schema its request asked for: valid, invalid or text."""
    a = _attempts(spark, root, "reply", "error", "schema_name").where(F.col("reply").isNotNull())
    return K.with_reply_status(a).select("request_id", "attempt", "schema_name", "status")


def classify_errors(spark: SparkSession, root: str, retries: int = J.DEFAULT_RETRIES) -> DataFrame:
    """Each failed attempt: rate-limited or other, the back-off it implies, and whether it was the last."""
    a = _attempts(spark, root, "error").where(F.col("error").isNotNull())
    cls = J.error_class("error")
    wait = (F.when(cls == J.RATE_LIMIT, F.lit(J.RATE_LIMIT_WAIT_S))
            .when(F.col("attempt") == retries, F.lit(None).cast("int"))
            .otherwise(F.lit(J.OTHER_WAIT_S)))
    return a.select("request_id", "attempt", cls.alias("error_class"), wait.cast("int").alias("wait_seconds"),
                    (F.col("attempt") >= retries).alias("terminal"))


def rolling_usage(spark: SparkSession, root: str, rpm: int = J.DEFAULT_RPM, tpm: int = J.DEFAULT_TPM,
                  safety: float = J.DEFAULT_SAFETY) -> DataFrame:
    """For every call attempt: the same judge's calls and tokens in the previous 60 seconds."""
    return K.rolling_usage(Tables(spark, root).judge_calls, rpm, tpm, safety)


def judge_reply_scores(spark: SparkSession, root: str) -> DataFrame:
    """Validated correctness replies turned into scores in [0, 1] per run and case."""
    t = Tables(spark, root)
    a = K.distinct_attempts(t.judge_calls, ["run_id", "row_id", "metric", "schema_name", "ts", "reply", "error"]).where(
        (F.col("metric") == CORRECTNESS) & (F.col("schema_name") == "score") & F.col("error").isNull()
        & F.col("reply").isNotNull())
    checked = K.with_reply_status(a).where(F.col("status") == "valid")
    latest = (checked.groupBy("run_id", "row_id")
              .agg(F.max(F.struct("ts", "attempt", "request_id", F.col("check.score").alias("score"))).alias("p")))
    scale = t.metric_defs.where(F.col("metric") == CORRECTNESS).select("score_scale").limit(1)
    return (latest.crossJoin(F.broadcast(scale))
            .select("run_id", "row_id", F.col("p.request_id").alias("request_id"),
                    (F.col("p.score") / F.col("score_scale")).alias("judge_score")))


def retry_outcomes(spark: SparkSession, root: str, retries: int = J.DEFAULT_RETRIES) -> DataFrame:
    """Per judge request: attempts, outcome, rate limits and total back-off."""
    # One shuffle by request_id serves both the copy removal and the per-request aggregate.
    calls = Tables(spark, root).judge_calls.withColumn("has_reply", F.col("reply").isNotNull())
    a = K.distinct_attempts(calls.repartition("request_id"), ["run_id", "ts", "has_reply", "error"])
    cls = J.error_class("error")
    wait = (F.when(cls == J.RATE_LIMIT, F.lit(J.RATE_LIMIT_WAIT_S))
            .when((cls == J.OTHER) & (F.col("attempt") < retries), F.lit(J.OTHER_WAIT_S))
            .otherwise(F.lit(0)))
    # A request's attempts share its run, so run_id joins the key: the aggregate stays hash-based.
    out = a.groupBy("request_id", "run_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max("has_reply").alias("ok"),
        F.max("attempt").alias("last"),
        F.count_if(cls == J.RATE_LIMIT).alias("n_rate_limited"),
        F.sum(wait).cast("long").alias("wait_seconds"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    outcome = (F.when(F.col("ok"), F.lit("success"))
               .when(F.col("last") == retries, F.lit("terminal")).otherwise(F.lit("incomplete")))
    return out.select("request_id", "run_id", "n_attempts", outcome.alias("outcome"),
                      "n_rate_limited", "wait_seconds", "first_ts", "last_ts")


def judge_usage_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run and judge: requests, attempts, errors, and tokens reported and effectively used."""
    a = _attempts(spark, root, "run_id", "judge", "tokens", "prompt_chars", "max_tokens", "error")
    failed = F.col("error").isNotNull()
    return a.groupBy("run_id", "judge").agg(
        F.count_distinct("request_id").alias("n_requests"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(failed).alias("n_errors"),
        F.coalesce(F.sum("tokens"), F.lit(0)).cast("long").alias("tokens_reported"),
        F.coalesce(F.sum(F.when(~failed, J.tokens_used())), F.lit(0)).cast("long").alias("tokens_used"))


def judge_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per judge and UTC day: attempts and the share that failed, by rate limit and other error."""
    a = _attempts(spark, root, "judge", "ts", "error")
    cls = J.error_class("error")
    # The UTC calendar day, whatever the session's time zone: days since the epoch.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / F.lit(86_400)).cast("int"))
    out = a.groupBy("judge", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(cls == J.RATE_LIMIT).alias("n_rate_limited"),
        F.count_if(cls == J.OTHER).alias("n_other"))
    return out.withColumn("error_share", (F.col("n_rate_limited") + F.col("n_other")) / F.col("n_attempts"))


def approx_token_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of token usage per successful call, per judge."""
    a = (_attempts(spark, root, "judge", "tokens", "prompt_chars", "max_tokens", "error")
         .where(F.col("error").isNull()).withColumn("u", J.tokens_used()))
    q = F.percentile_approx("u", [0.5, 0.95], accuracy)
    return (a.groupBy("judge").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("judge", "n", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p95")))


def land_calls(calls: DataFrame, out: str) -> DataFrame:
    """Land attempts into ``out/calls`` (and invalid replies into ``out/quarantine``), once each.

    Returns the landed table after the append. Attempts already landed are skipped, so a
    rerun, or the same batch delivered twice, lands nothing twice. The quarantine is taken
    from the written table, so each reply is parsed once.
    """
    spark = calls.sparkSession
    append_new(K.land(calls), f"{out}/calls", K.CALL_KEY)
    table = spark.read.schema(K.LANDED_STORED).parquet(f"{out}/calls")
    append_new(table.where(F.col("status") == "invalid"), f"{out}/quarantine", K.CALL_KEY)
    return table.select(*K.LANDED.fieldNames())


def land_judge_calls(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land raw judge call attempts: dedupe, classify, validate, compute usage; quarantine invalid replies."""
    return land_calls(Tables(spark, root).judge_calls, out or work_dir(spark, "land_judge_calls", root))


def call_log(calls: DataFrame) -> DataFrame:
    """The durable call-log shape: one row per attempt with effective usage and raw reply or error."""
    cols = ["run_id", "row_id", "judge", "ts", "tokens", "prompt_chars", "max_tokens", "reply", "error"]
    return K.distinct_attempts(calls, cols).select(
        "request_id", "attempt", "run_id", "row_id", "judge", "ts", J.tokens_used().alias("tokens_used"),
        "reply", "error")


def append_call_log(calls: DataFrame, path: str) -> DataFrame:
    """Append attempts not yet logged to the call log at ``path``; return the whole log."""
    log = call_log(calls)
    append_new(log, path, K.CALL_KEY)
    return read_back(calls.sparkSession, path, log)


def write_call_log(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Append every judge call attempt, raw reply or error included, to the durable call log."""
    return append_call_log(Tables(spark, root).judge_calls, path or work_dir(spark, "call_log", root))


def retry_cost(spark: SparkSession, root: str) -> DataFrame:
    """Per run and judge: the token budget taken by failed attempts (reported usage, else the
    throttle's estimate) against all attempts: what retries cost."""
    a = _attempts(spark, root, "run_id", "judge", "tokens", "prompt_chars", "max_tokens", "error")
    u, failed = J.tokens_used(), F.col("error").isNotNull()
    out = a.groupBy("run_id", "judge").agg(
        F.count_if(failed).alias("n_failed"),
        F.coalesce(F.sum(F.when(failed, u)), F.lit(0)).cast("long").alias("tokens_failed"),
        F.sum(u).cast("long").alias("tokens_total"))
    return out.withColumn("failed_share", F.col("tokens_failed") / F.col("tokens_total"))
