"""Stage-three comparison: for each tuned run with a baseline, every report and the verdict.

The per-case table (chosen answer, relevancy and correctness for every run and case) is
computed once, written, and every artefact is derived from the written table, so the raw
generations and scores are aggregated once however many reports are produced.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneval.operators.scores import CORRECTNESS
from tuneval.operators.joins import per_run_table
from tuneval.plans import reports
from tuneval.plans.sft import checkpoint_losses
from tuneval.session import work_dir
from tuneval.sources.tables import Tables


def deltas_with_verdict(deltas: DataFrame) -> DataFrame:
    """Delta rows with the pair's verdict, from its Correctness change (0 when absent)."""
    change = (deltas.groupBy("tuned_run_id")
              .agg(F.max(F.when(F.col("metric") == CORRECTNESS, F.col("avg_change"))).alias("c"))
              .select("tuned_run_id", reports.verdict_label(F.coalesce("c", F.lit(0.0))).alias("verdict")))
    return deltas.join(change, "tuned_run_id").select(
        "tuned_run_id", "baseline_run_id", "metric", "baseline_avg", "tuned_avg", "baseline_pass_rate",
        "tuned_pass_rate", "avg_change", "relative_change_percent", "pass_rate_change", "verdict")


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def compare_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write paired answers, triage, best and worst cases and the delta report; return deltas and verdicts.

    After the per-case table is written, the artefacts are independent Spark jobs; they are
    submitted together from a small thread pool so their tasks share the executors.
    """
    out = out or work_dir(spark, "compare_runs", root)
    t = Tables(spark, root)
    cases = _write(reports.case_table(t), f"{out}/cases")

    def triage_and_counts() -> None:
        triaged = _write(reports.triage_of(t.runs, cases.drop("answer")).drop("answer"), f"{out}/triage")
        _write(reports.cluster_counts(triaged), f"{out}/triage_counts")

    jobs = [
        lambda: _write(reports.pairs_of(cases, t.runs, t.qa_rows), f"{out}/paired_answers", ["tuned_run_id"]),
        triage_and_counts,
        lambda: _write(reports.with_texts(reports.best_of(cases, t.runs), cases, t.qa_rows).select(*reports.BEST_COLUMNS), f"{out}/best_cases"),
        lambda: _write(reports.with_texts(reports.worst_of(cases, t.runs), cases, t.qa_rows).select(*reports.WORST_COLUMNS), f"{out}/worst_cases"),
        lambda: _write(deltas_with_verdict(reports.deltas(t)), f"{out}/delta_report"),
    ]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        for done in [pool.submit(job) for job in jobs]:
            done.result()
    report = deltas_with_verdict(reports.deltas(t))
    return spark.read.schema(report.schema).parquet(f"{out}/delta_report").select(*report.columns)


def finetune_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each fine-tuning run's validation loss beside the change in correctness its tuned models reached."""
    t = Tables(spark, root)
    # One row per checkpoint: both the best and the last one come from the same pass over the losses.
    losses = checkpoint_losses(t.token_losses).where("val_loss is not null")
    trained = losses.groupBy("run_id").agg(F.min(F.struct("val_loss", "step")).alias("best"),
                                           F.max_by("val_loss", "step").alias("final_loss"))
    tuned = t.runs.where("kind = 'tuned'").select("run_id", "sft_run_id").distinct()
    reached = (reports.verdicts(t).where("both_scored").select("run_id", "correctness_change").distinct()
               .join(per_run_table(tuned), "run_id").groupBy("sft_run_id")
               .agg(F.count("*").alias("n_compared"), F.avg("correctness_change").alias("mean_change"),
                    F.max("correctness_change").alias("max_change")))
    return (t.runs.where("kind = 'sft'").select("run_id").distinct().join(trained, "run_id", "left")
            .withColumnRenamed("run_id", "sft_run_id").join(reached, "sft_run_id", "left")
            .select("sft_run_id", F.col("best.step").alias("best_step"), F.col("best.val_loss").alias("best_loss"),
                    "final_loss", F.coalesce("n_compared", F.lit(0)).alias("n_compared"), "mean_change", "max_change"))
