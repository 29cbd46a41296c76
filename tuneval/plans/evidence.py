"""What a dataset's passages say about the claims of its answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneval.functions.text import strip_ws
from tuneval.operators.cases import qa_by_row
from tuneval.operators.retrieval import best_passages
from tuneval.plans.recorded import call_logs, claims_with_verdicts
from tuneval.sources.tables import Tables

EVIDENCE_K = 3


def own_passages() -> Column:
    """A row's retrieved passages or, where it has none, its whole context."""
    retrieved = F.filter("retrieval_context", lambda p: p.isNotNull())
    return F.transform(F.when(F.size(retrieved) > 0, retrieved).otherwise(F.array("context")), strip_ws)


def claim_evidence(spark: SparkSession, root: str, k: int = EVIDENCE_K) -> DataFrame:
    """For each claim of an answer, the k passages of the whole dataset that match it best.

    A claim that its case's context doesn't support may stand elsewhere in the dataset: then retrieval missed
    a passage. Where nothing matches, the model made it up.
    """
    t = Tables(spark, root)
    rows = qa_by_row(t.qa_rows.select("row_id", "dataset", own_passages().alias("own")))
    # Written once: the claims are both searched for and joined with what was found.
    claims = claims_with_verdicts(call_logs(t)).join(rows, "row_id").checkpoint()
    passages = t.qa_rows.select("dataset", F.explode(own_passages()).alias("passage")).distinct()
    found = best_passages(claims.select("dataset", F.col("claim").alias("text")).distinct(), passages, k)
    return (claims.join(found.withColumnRenamed("text", "claim"), ["dataset", "claim"])
            .select("run_id", "row_id", "position", F.col("rank").cast("int").alias("rank"), "claim", "verdict", "passage", "score",
                    F.coalesce(F.array_contains("own", F.col("passage")), F.lit(False)).alias("in_context")))
