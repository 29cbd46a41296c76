"""Scores and verdicts rebuilt from the judges' recorded replies, without calling a judge again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneval.functions.judge import extract_json
from tuneval.functions.numeric import round_half_up
from tuneval.functions.replies import SCORE_SCHEMA, STATEMENTS_SCHEMA, VERDICTS_SCHEMA, reply_check
from tuneval.operators.joins import per_run_table
from tuneval.operators.scores import DEFAULT_THRESHOLD, FAITHFULNESS, SCORE_KEY
from tuneval.plans.storage import write_summary_documents
from tuneval.session import fresh_dir
from tuneval.sources.tables import Tables

CALL_COLUMNS = ("request_id", "attempt", "run_id", "row_id", "metric", "purpose", "ts", "schema_name", "reply", "error")


def call_logs(t: Tables) -> DataFrame:
    """The attempts of both call logs, with the columns that replies are judged by."""
    return t.judge_calls.select(*CALL_COLUMNS).unionByName(t.context_calls.select(*CALL_COLUMNS))


def _latest(usable: Column, *values: Column) -> Column:
    """Aggregate: of the usable attempts, the latest by time, attempt and request. Copies change nothing."""
    return F.max(F.when(usable, F.struct("ts", "attempt", "request_id", *values)))


def scores_from_replies(calls: DataFrame, metric_defs: DataFrame) -> DataFrame:
    """One row per run, case and metric of ``calls``: the score in its latest valid reply.

    A rubric score is divided by the metric's scale; a list of verdicts gives the share of 'yes'.
    ``status`` is scored, empty (a list without verdicts) or no_valid_reply.
    """
    defs = metric_defs.select("metric", "reply_schema", "score_scale").distinct()
    # Replies of other schemas and of failed attempts are blanked first, so the parser only sees candidates.
    candidate = (F.col("schema_name") == F.col("reply_schema")) & F.col("error").isNull()
    checked = (calls.join(per_run_table(defs), "metric")
               .select(*SCORE_KEY, "ts", "attempt", "request_id", "reply_schema", "score_scale",
                       F.when(candidate, F.col("reply")).alias("reply"))
               .withColumn("check", reply_check(extract_json("reply"), "reply_schema")))
    score = (F.when(F.col("reply_schema") == SCORE_SCHEMA, F.col("check.score") / F.col("score_scale"))
             .when((F.col("reply_schema") == VERDICTS_SCHEMA) & (F.col("check.n_items") > 0),
                   F.col("check.n_yes") / F.col("check.n_items")))
    best = checked.groupBy(*SCORE_KEY).agg(
        _latest(F.col("check.parses") & F.col("check.schema_ok"), score.alias("score")).alias("best"))
    status = (F.when(F.col("best").isNull(), F.lit("no_valid_reply"))
              .when(F.col("best.score").isNull(), F.lit("empty")).otherwise(F.lit("scored")))
    return best.select(*SCORE_KEY, F.col("best.score").alias("score"), F.col("best.request_id").alias("request_id"),
                       status.alias("status"))


def rebuild_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every run's scores for all metrics, rebuilt from recorded replies, written and read back."""
    t = Tables(spark, root)
    scores = scores_from_replies(call_logs(t), t.metric_defs)
    out = out or fresh_dir(spark, "rebuilt_scores")
    scores.write.parquet(out)
    return spark.read.schema(scores.schema).parquet(out)


def evaluate_context_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Runs on data with context: mean, pass rate and change against the baseline for every metric.

    Writes the per-case scores to ``out/scores`` and one JSON document per run to ``out/reports``.
    """
    t = Tables(spark, root)
    out = out or fresh_dir(spark, "context_runs")
    cases = t.context_generations.select("run_id", "row_id").distinct()
    scores = (scores_from_replies(t.context_calls, t.metric_defs).where("score is not null")
              .join(cases, ["run_id", "row_id"], "left_semi").select(*SCORE_KEY, "score"))
    scores.write.parquet(f"{out}/scores")
    scores = spark.read.schema(scores.schema).parquet(f"{out}/scores")

    runs = t.context_runs.select("run_id", "baseline_run_id", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)).alias("limit")).distinct()
    metrics = t.metric_defs.agg(F.collect_set("metric").alias("metrics"))
    # One row per run and metric, also where nothing was scored.
    asked = (cases.groupBy("run_id").agg(F.count("*").alias("n_cases")).join(per_run_table(runs), "run_id")
             .crossJoin(F.broadcast(metrics)).withColumn("metric", F.explode("metrics")))
    means = (scores.join(per_run_table(runs), "run_id").groupBy("run_id", "metric")
             .agg(F.count("*").alias("n"), F.avg("score").alias("avg_score"),
                  F.avg((F.col("score") >= F.col("limit")).cast("double")).alias("pass_rate")))
    baseline = means.select(F.col("run_id").alias("baseline_run_id"), "metric", F.col("avg_score").alias("baseline_avg"))
    result = (asked.join(means, ["run_id", "metric"], "left").join(baseline, ["baseline_run_id", "metric"], "left")
              .select("run_id", "metric", "n_cases", F.coalesce("n", F.lit(0)).alias("n"), "avg_score", "pass_rate",
                      round_half_up(F.col("avg_score") - F.col("baseline_avg"), 4).alias("avg_change")))
    result.write.parquet(f"{out}/summary")
    result = spark.read.schema(result.schema).parquet(f"{out}/summary")
    # A document lists as many entries as there are metrics.
    entries = F.array_sort(F.collect_list(F.struct("metric", "n", "avg_score", "pass_rate", "avg_change")))
    write_summary_documents(result.groupBy("run_id", "n_cases").agg(entries.alias("metrics"))
                            .select("run_id", F.to_json(F.struct("n_cases", "metrics")).alias("report")), f"{out}/reports")
    return result


def claims_with_verdicts(calls: DataFrame) -> DataFrame:
    """Each claim of the latest valid claims reply, with the verdict at its place in the latest valid verdicts reply."""
    is_claims = (F.col("purpose") == "claims") & (F.col("schema_name") == STATEMENTS_SCHEMA)
    is_verdicts = (F.col("purpose") == "verdicts") & (F.col("schema_name") == VERDICTS_SCHEMA)
    checked = (calls.where((F.col("metric") == FAITHFULNESS) & F.col("error").isNull() & (is_claims | is_verdicts))
               .withColumn("check", reply_check(extract_json("reply"), "schema_name"))
               .where(F.col("check.parses") & F.col("check.schema_ok")))
    text = F.col("check.repaired").alias("text")
    latest = checked.groupBy("run_id", "row_id").agg(_latest(is_claims, text).alias("claims"),
                                                     _latest(is_verdicts, text).alias("verdicts"))
    claims = F.from_json("claims.text", "statements array<string>")["statements"]
    verdicts = F.from_json("verdicts.text", "verdicts array<struct<verdict: string>>")["verdicts"]["verdict"]
    return (latest.select("run_id", "row_id", verdicts.alias("verdicts"), F.posexplode(claims).alias("at", "claim"))
            .select("run_id", "row_id", (F.col("at") + 1).alias("position"), "claim",
                    F.get("verdicts", F.col("at")).alias("verdict")))


def claim_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each claim of an answer and whether the judge found the context to support it."""
    return claims_with_verdicts(call_logs(Tables(spark, root)))
