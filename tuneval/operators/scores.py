"""Score operators: effective scores, merged attempts, per-metric summaries.

A metric attempt table may hold failures, retries, resumed runs and exact repeats. The
"effective" score of a (run, case, metric) key is the non-null score of its highest attempt.
All operators here are partial + final hash aggregates: a hot run only makes its partial
aggregates bigger, never one task's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELEVANCY = "AnswerRelevancyMetric"
CORRECTNESS = "Correctness"
FAITHFULNESS = "FaithfulnessMetric"
CONTEXTUAL_RELEVANCY = "ContextualRelevancyMetric"
DEFAULT_THRESHOLD = 0.7

SCORE_KEY = ["run_id", "row_id", "metric"]


def effective_scores(metric_scores: DataFrame) -> DataFrame:
    """One row per (run_id, row_id, metric) with a non-null score: that of the highest attempt.

    ``max_by`` over fixed-width values keeps this a hash aggregate; rows equal in key and
    attempt are identical, so the pick is deterministic.
    """
    return (metric_scores.where(F.col("score").isNotNull())
            .groupBy(*SCORE_KEY)
            .agg(F.max_by("score", "attempt").alias("score"), F.max("attempt").alias("attempt")))


def merge_attempts(metric_scores: DataFrame, with_count: bool = False) -> DataFrame:
    """One row per key: the highest successful attempt, else the highest failed attempt.

    Repeated identical rows collapse because the choice is a max over (has score, attempt)
    and rows equal in key and attempt are identical. The result does not depend on batch
    order, so applying the same rows twice gives the same table.
    """
    cols = ["score", "error", "attempt", "scored_at", "rubric_hash"]
    pick = F.max(F.struct(F.col("score").isNotNull().alias("ok"), F.col("attempt").alias("a"),
                          *cols)).alias("pick")
    aggs = [pick]
    if with_count:
        aggs.append(F.count_distinct("attempt").cast("int").alias("n_attempts"))
    out = metric_scores.groupBy(*SCORE_KEY).agg(*aggs)
    select = [*SCORE_KEY, *[F.col(f"pick.{c}").alias(c) for c in cols]]
    if with_count:
        select.append("n_attempts")
    return out.select(*select)


def run_thresholds(runs: DataFrame) -> DataFrame:
    """run_id with its pass threshold (0.7 when the run has none)."""
    return runs.select("run_id", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)).alias("t"))


def summarize(effective: DataFrame, runs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per run, metric (and ``by``): mean, share >= the run's threshold, and count.

    ``runs`` is a fixed dimension table; the join is left to the planner, which broadcasts it
    when its size is under the broadcast threshold and shuffles otherwise.
    """
    keys = ["run_id", *(by or []), "metric"]
    t = F.coalesce(F.col("t"), F.lit(DEFAULT_THRESHOLD))
    return (effective.join(run_thresholds(runs), "run_id", "left")
            .groupBy(*keys)
            .agg(F.avg("score").alias("avg_score"),
                 (F.count_if(F.col("score") >= t) / F.count(F.lit(1))).alias("pass_rate"),
                 F.count(F.lit(1)).alias("n")))
