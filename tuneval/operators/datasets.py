"""Dataset operators: context coverage and the metrics each run or dataset evaluates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneval.functions.text import non_empty
from tuneval.operators.dedupe import drop_copies

GOLDEN = "golden_eval"
TRAIN = "train"
VALIDATION = "validation"
# A dataset enables the context metrics when at least 4 in 5 golden rows carry context.
CONTEXT_SHARE_NUM, CONTEXT_SHARE_DEN = 4, 5


def context_coverage(qa_rows: DataFrame) -> DataFrame:
    """Per dataset with golden rows: n_rows, n_with_context and has_context (exact 80% test)."""
    golden = drop_copies(qa_rows.where(F.col("split") == GOLDEN).select("row_id", "dataset", "context"))
    return (golden.groupBy("dataset")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(non_empty("context")).alias("n_with_context"))
            .withColumn("has_context",
                        F.lit(CONTEXT_SHARE_DEN) * F.col("n_with_context")
                        >= F.lit(CONTEXT_SHARE_NUM) * F.col("n_rows")))


def dataset_metrics(coverage: DataFrame, metric_defs: DataFrame) -> DataFrame:
    """(dataset, metric, threshold): metrics without context always, context metrics when covered.

    Both inputs have one row per dataset or metric, so the pairing is bounded by
    datasets x metrics and is planned as a broadcast nested loop.
    """
    m = metric_defs.select("metric", "needs_context", "threshold")
    return (coverage.select("dataset", "has_context")
            .join(F.broadcast(m), (~F.col("needs_context")) | F.col("has_context"))
            .select("dataset", "metric", "threshold"))


def run_metrics(runs: DataFrame, qa_rows: DataFrame, metric_defs: DataFrame) -> DataFrame:
    """(run_id, metric): the metrics active for each run, from its dataset's coverage."""
    cov = context_coverage(qa_rows).select("dataset", "has_context")
    r = runs.select("run_id", "dataset").join(cov, "dataset", "left")
    m = metric_defs.select("metric", "needs_context")
    return (r.join(F.broadcast(m), (~F.col("needs_context")) | F.coalesce(F.col("has_context"), F.lit(False)))
            .select("run_id", "metric"))
