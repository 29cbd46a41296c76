"""Stored artifacts of evaluation runs: answer records, run reports, and reading them back.

Answer records are written as JSON lines partitioned by run, so one run's folder can be
replaced without touching the others, and readers scale with the number of files. Reports
are one JSON document per run; their per-case list grows with the run, so large runs are
better read from ``per_case_scores`` than from the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tuneval.functions.numeric import round_half_up
from tuneval.operators import cases as C
from tuneval.operators.scores import effective_scores, summarize
from tuneval.plans.reports import case_score_maps, run_facts
from tuneval.session import work_dir
from tuneval.sources.json_arrays import read_json_arrays
from tuneval.sources.tables import Tables

ANSWER = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("question", T.StringType()),
    T.StructField("expected_answer", T.StringType()), T.StructField("generated_answer", T.StringType()),
    T.StructField("context", T.StringType()), T.StructField("run_id", T.StringType()),
])

# Text files partitioned by run: the run id stays a string whatever it looks like.
RUN_FOLDER = T.StructType([T.StructField("run_id", T.StringType())])
TEXT_FILES = T.StructType([T.StructField("value", T.StringType()), *RUN_FOLDER.fields])

PAIRED = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("question", T.StringType()),
    T.StructField("expected_answer", T.StringType()), T.StructField("baseline_answer", T.StringType()),
    T.StructField("finetuned_answer", T.StringType()), T.StructField("context", T.StringType()),
])


def answer_records(generations: DataFrame, qa_rows: DataFrame) -> DataFrame:
    """Per run and case: question, expected answer, chosen generated answer and context."""
    ans = C.chosen_answers(generations).select("run_id", "row_id", F.col("answer").alias("generated_answer"))
    qa = C.qa_by_row(qa_rows.select("row_id", "question", F.col("answer").alias("expected_answer"), "context"))
    return ans.join(qa, "row_id", "left").select(
        "run_id", "row_id", "question", "expected_answer", "generated_answer", "context")


def write_answer_records(records: DataFrame, path: str) -> DataFrame:
    """Write records as JSON lines, one folder per run (a rerun replaces that run's folder)."""
    (records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").json(path))
    return read_answer_records(records.sparkSession, path)


def read_answer_records(spark: SparkSession, path: str) -> DataFrame:
    """Read answer records written by ``write_answer_records``."""
    return spark.read.schema(ANSWER).json(path).select(
        "run_id", "row_id", "question", "expected_answer", "generated_answer", "context")


def write_answers(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save each evaluation run's answer records, one folder per run, and return what was written."""
    t = Tables(spark, root)
    return write_answer_records(answer_records(t.generations, t.qa_rows),
                                path or work_dir(spark, "answers", root))


def read_answer_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read per-run JSON array files of paired answers; a record's array position is its ``idx``.

    Files live under ``path/run_id=<run>/``; a large one is read by many tasks.
    """
    return read_json_arrays(spark, path, PAIRED, RUN_FOLDER)


def summary_documents(runs: DataFrame, generations: DataFrame, metric_scores: DataFrame,
                      qa_rows: DataFrame) -> DataFrame:
    """One JSON report per evaluation run: run facts, per-metric summary, per-case scores."""
    facts = run_facts(runs, generations, metric_scores)
    metric = summarize(effective_scores(metric_scores), runs).select(
        "run_id", "metric", F.struct(round_half_up("avg_score", 4).alias("avg_score"),
                                     round_half_up("pass_rate", 4).alias("pass_rate"), "n").alias("m"))
    metrics = metric.groupBy("run_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("metric", "m")))).alias("metrics"))
    per_case = (case_score_maps(generations, metric_scores, qa_rows)
                .groupBy("run_id")
                .agg(F.array_sort(F.collect_list(F.struct(F.col("row_id").alias("idx"), "question", "scores")),
                                  lambda a, b: F.signum(a["idx"] - b["idx"]).cast("int"))
                     .alias("per_case")))
    doc = F.struct("model", "dataset", "judge", "threshold", "n_samples", "n_failed",
                   F.coalesce("metrics", F.create_map().cast("map<string,struct<avg_score:double,pass_rate:double,n:bigint>>")).alias("metrics"),
                   "per_case")
    return (facts.join(metrics, "run_id", "left").join(per_case, "run_id", "left")
            .select("run_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("report")))


def write_summary_documents(docs: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per run (a text file under ``path/run_id=<run>/``)."""
    (docs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").text(path))
    return read_summary_documents(docs.sparkSession, path)


def read_summary_documents(spark: SparkSession, path: str) -> DataFrame:
    """(run_id, report) for every stored report."""
    return spark.read.schema(TEXT_FILES).text(path).select("run_id", F.col("value").alias("report"))


def write_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save each evaluation run's nested summary document and return what was written."""
    t = Tables(spark, root)
    docs = summary_documents(t.runs, t.generations, t.metric_scores, t.qa_rows)
    return write_summary_documents(docs, path or work_dir(spark, "reports", root))


METRIC_ENTRY = T.MapType(T.StringType(), T.StructType([
    T.StructField("avg_score", T.DoubleType()), T.StructField("pass_rate", T.DoubleType()),
    T.StructField("n", T.LongType())]))


def summary_metrics(docs: DataFrame) -> DataFrame:
    """Each stored report's metrics, looked up by name: one row per run and metric."""
    metrics = F.from_json(F.get_json_object("report", "$.metrics"), METRIC_ENTRY)
    return (docs.select("run_id", F.explode(metrics).alias("metric", "m"))
            .select("run_id", "metric", "m.avg_score", "m.pass_rate", "m.n"))
