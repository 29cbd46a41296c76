"""Incremental scoring: score answers as they land, skipping cases already recorded.

Each micro-batch of answer records (one chosen answer per run and case) is reduced to the
cases its run's progress table does not record yet; those are scored with every active
metric, and their scores and progress lines are appended once each. A restart resumes after
the last committed batch, and a re-delivered batch finds its cases already recorded, so the
final scores equal those of one uninterrupted batch run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tuneval.backends.judge import JudgeSpec
from tuneval.operators.scores import SCORE_KEY
from tuneval.plans.checkpoints import progress_lines
from tuneval.plans.evaluation import STAND_IN_JUDGE, score_generations
from tuneval.sources.sinks import append_new, existing_table
from tuneval.sources.tables import METRIC_SCORES, Tables
from tuneval.streaming.sources import landing_stream, run_available

CASE = ["run_id", "row_id"]


def stream_score_cases(spark: SparkSession, landing: str, root: str, out: str, checkpoint: str,
                       spec: JudgeSpec = STAND_IN_JUDGE, files_per_batch: int | None = 1) -> DataFrame:
    """Score landing answer records incrementally; return the scores table (metric_scores shape)."""
    qa_rows = Tables(spark, root).qa_rows

    def handle(batch: DataFrame, batch_id: int) -> None:
        recorded = existing_table(spark, f"{out}/lines", spark.createDataFrame([], "run_id string, row_id long, line string"))
        todo = batch if recorded is None else batch.join(recorded.select(*CASE), CASE, "left_anti")
        todo = todo.persist()
        try:
            scores = score_generations(spark, root, todo, spec, f"{out}/calls")
            append_new(scores, f"{out}/scores", SCORE_KEY)
            written = spark.read.schema(METRIC_SCORES).parquet(f"{out}/scores").join(todo.select(*CASE), CASE, "left_semi")
            append_new(progress_lines(todo, written, qa_rows), f"{out}/lines", CASE)
        finally:
            todo.unpersist()

    run_available(landing_stream(spark, landing, "generations", files_per_batch), handle, checkpoint, "scoring")
    return spark.read.schema(METRIC_SCORES).parquet(f"{out}/scores").select(*METRIC_SCORES.fieldNames())
