"""Judge-scored metrics as table operators.

Each (run, case, metric) becomes one judge request. Statement-based metrics split text into
sentences with JVM expressions and ask for one verdict per sentence; the score is the share
of 'yes' verdicts. Correctness asks for a rubric score from 0 to the metric's scale. A case
whose metric cannot be asked (no statements) gets an error row without a judge call, and a
failing request loses only its own score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneval.backends.judge import identity
from tuneval.functions.text import strip_ws
from tuneval.operators.calls import distinct_attempts, with_reply_status
from tuneval.operators.joins import per_run_table
from tuneval.operators.scores import CONTEXTUAL_RELEVANCY, CORRECTNESS, FAITHFULNESS, RELEVANCY

JSON_ONLY = "Answer with one JSON object and nothing else."
DEFAULT_MAX_TOKENS = 1024
# What each statement-based metric judges: (text split into statements, text they are judged against).
STATEMENT_TARGETS = {
    RELEVANCY: ("actual_output", "input"),
    FAITHFULNESS: ("actual_output", "context"),
    CONTEXTUAL_RELEVANCY: ("context", "input"),
}
DEFAULT_RUBRIC = ("Judge whether the actual output answers the question correctly, taking the expected "
                  "output as the reference. Score from 0 (wrong or unsafe) to 10 (fully correct).")


def sentences(text: Column) -> Column:
    """Sentences of a text: split after . ! ? or at line breaks, stripped, empty ones dropped."""
    parts = F.split(F.coalesce(text, F.lit("")), r"(?<=[.!?])\s+|\n+")
    return F.filter(F.transform(parts, lambda s: strip_ws(s)), lambda s: F.length(s) > 0)


def metric_requests(cases: DataFrame, active: DataFrame, judge,
                    max_tokens: int = DEFAULT_MAX_TOKENS) -> DataFrame:
    """One request per case and active metric.

    ``cases``: run_id, row_id, input, actual_output, expected_output, retrieval_context.
    ``active``: run_id, metric, reply_schema, rubric (null for metrics without one).
    Another ``judge``, or the same with other settings, gets requests of its own.
    """
    c = cases.withColumn("context", F.coalesce(F.array_join("retrieval_context", "\n"), F.lit("")))
    j = c.join(per_run_table(active), "run_id")
    statements, target = F.lit(None).cast("array<string>"), F.lit(None).cast("string")
    for metric, (src, tgt) in STATEMENT_TARGETS.items():
        statements = F.when(F.col("metric") == metric, sentences(F.col(src))).otherwise(statements)
        target = F.when(F.col("metric") == metric, F.col(tgt)).otherwise(target)
    generic = F.col("reply_schema") == "verdicts"
    statements = F.when(statements.isNull() & generic, sentences(F.col("actual_output"))).otherwise(statements)
    target = F.when(target.isNull() & generic, F.col("input")).otherwise(target)
    rubric = F.coalesce(F.col("rubric"), F.lit(DEFAULT_RUBRIC))
    score_prompt = F.concat_ws("\n", rubric, F.concat(F.lit("Question: "), F.col("input")),
                               F.concat(F.lit("Actual output: "), F.col("actual_output")),
                               F.concat(F.lit("Expected output: "), F.col("expected_output")),
                               F.lit('Reply as {"score": <number>, "reason": <text>}.'))
    verdict_prompt = F.concat_ws("\n", F.concat(F.lit("For each statement, say whether it is relevant to or "
                                                      "supported by the text. Text: "), F.col("_target")),
                                 F.concat(F.lit("Statements: "), F.to_json(F.col("_statements"))),
                                 F.lit('Reply as {"verdicts": [{"verdict": "yes" | "no" | "idk"}]}.'))
    out = (j.withColumn("_statements", statements).withColumn("_target", target)
           .withColumn("_prompt", F.when(F.col("reply_schema") == "score", score_prompt).otherwise(verdict_prompt)))
    return out.select(
        F.md5(F.concat_ws("|", "run_id", F.col("row_id").cast("string"), "metric", F.lit(identity(judge)), F.md5("_prompt"))).alias("request_id"),
        "run_id", "row_id", "metric", F.col("reply_schema").alias("purpose"), F.lit(judge.name).alias("judge"),
        F.concat_ws("\n", "_prompt", F.lit(JSON_ONLY)).alias("prompt"),
        F.length("_prompt").cast("int").alias("prompt_chars"), F.lit(max_tokens).alias("max_tokens"),
        F.col("reply_schema").alias("schema_name"), F.lit(1).alias("first_attempt"),
        F.col("input").alias("question"), F.col("actual_output").alias("answer"),
        F.col("expected_output").alias("expected"), F.col("_target").alias("target"),
        F.col("_statements").alias("statements"))


def askable(requests: DataFrame) -> Column:
    """A request can be sent unless it is statement-based and has no statements."""
    return (F.col("schema_name") != "verdicts") | (F.size("statements") > 0)


def rubric_hash(rubric: Column) -> Column:
    """A short, stable fingerprint of a rubric text, stored with correctness scores."""
    return F.substring(F.md5(F.coalesce(rubric, F.lit(DEFAULT_RUBRIC))), 1, 12)


def scores_from_attempts(requests: DataFrame, attempts: DataFrame, metric_defs: DataFrame) -> DataFrame:
    """metric_scores rows from the final attempt of each request (plus unaskable requests)."""
    checked = with_reply_status(distinct_attempts(attempts, ["ts", "schema_name", "reply", "error"]))
    last = (checked.groupBy("request_id")
            .agg(F.max(F.struct("attempt", "status", "error", "ts", F.col("check.score").alias("score"),
                                F.col("check.n_items").alias("n_items"), F.col("check.n_yes").alias("n_yes")))
                 .alias("a")))
    scale = metric_defs.select("metric", F.coalesce("score_scale", F.lit(1.0)).alias("scale"),
                               rubric_hash(F.col("rubric")).alias("rubric_fingerprint"))
    r = requests.select("request_id", "run_id", "row_id", "metric", "schema_name", askable(requests).alias("ok"))
    j = r.join(last, "request_id", "left").join(scale, "metric", "left")
    status = F.col("a.status")
    score = (F.when(status != "valid", F.lit(None).cast("double"))
             .when(F.col("schema_name") == "score", F.col("a.score") / F.col("scale"))
             .when(F.col("a.n_items") > 0, F.col("a.n_yes") / F.col("a.n_items")))
    error = (F.when(~F.col("ok"), F.lit("ValueError: no statements to judge"))
             .when(status == "error", F.col("a.error"))
             .when(status == "invalid", F.lit("ValidationError: the judge reply does not match its schema"))
             .when(score.isNull(), F.lit("ValueError: no verdicts to score")))
    return j.select("run_id", "row_id", "metric", F.when(error.isNull(), score).alias("score"), error.alias("error"),
                    F.coalesce(F.col("a.attempt"), F.lit(1)).alias("attempt"),
                    F.coalesce(F.col("a.ts"), F.current_timestamp()).alias("scored_at"),
                    F.when(F.col("metric") == CORRECTNESS, F.col("rubric_fingerprint")).alias("rubric_hash"))
