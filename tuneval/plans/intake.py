"""Dataset intake: landing, cleaning, field resolution, coverage, metric choice and sampling.

Landed question/answer rows can repeat (a repeated row is an identical copy), carry padded or
blank text, and spread very unevenly over datasets. Jobs here deduplicate on ``row_id``,
strip with the full Unicode white space set, and draw seeded samples from an md5 key of the
row id, so results never depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tuneval.functions.keys import DEFAULT_SEED, seeded_key
from tuneval.functions.replies import record_fields
from tuneval.functions.text import coerce_list, coerce_string, has_text, strip_ws
from tuneval.operators.cases import qa_by_row
from tuneval.operators.datasets import GOLDEN, TRAIN, VALIDATION, context_coverage as coverage_of
from tuneval.operators.datasets import dataset_metrics
from tuneval.operators.joins import per_run_table
from tuneval.operators.ranking import rank_within, top_k
from tuneval.session import fresh_dir, work_dir
from tuneval.sources.tables import QA_ROWS, Tables

# Field aliases, in priority order, for each role a dataset column can play.
QUESTION_ALIASES = ("question", "input", "query", "prompt", "instruction")
ANSWER_ALIASES = ("answer", "expected_answer", "output", "response", "completion")
CONTEXT_ALIASES = ("context", "retrieval_context", "reference", "passage", "background")

SAMPLE_N = 54
CATEGORY_QUOTA = 6


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per dataset and split: distinct row_ids and rows as landed."""
    qa = Tables(spark, root).qa_rows
    return qa.groupBy("dataset", "split").agg(F.count_distinct("row_id").alias("n_rows"),
                                              F.count(F.lit(1)).alias("n_landed"))


def _filled(df: DataFrame, name: str) -> Column:
    """Aggregate: does any row of the group hold a non-empty value in column ``name``?"""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.ArrayType):
        present = c.isNotNull() & (F.size(c) > 0)
    elif isinstance(dtype, T.StringType):
        present = c.isNotNull() & (F.length(c) > 0)
    else:
        present = c.isNotNull()
    return F.max(present)


def resolve_field_names(df: DataFrame, by: str = "dataset") -> DataFrame:
    """Per group: the first alias of each role that is a column and is filled in some row."""
    roles = {"question_field": QUESTION_ALIASES, "answer_field": ANSWER_ALIASES,
             "context_field": CONTEXT_ALIASES}
    present = sorted({a for aliases in roles.values() for a in aliases if a in df.columns})
    aggs = [_filled(df, a).alias(f"has_{a}") for a in present]
    out = df.groupBy(by).agg(*aggs) if aggs else df.select(by).distinct()
    picks = []
    for role, aliases in roles.items():
        pick = F.lit(None).cast("string")
        for alias in reversed([a for a in aliases if a in present]):
            pick = F.when(F.col(f"has_{alias}"), F.lit(alias)).otherwise(pick)
        picks.append(pick.alias(role))
    out = out.select(by, *picks)
    return out.withColumn("ok", F.col("question_field").isNotNull() & F.col("answer_field").isNotNull())


def resolve_fields(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: which column holds the question, the answer and the context."""
    return resolve_field_names(Tables(spark, root).qa_rows)


def coerce_text(spark: SparkSession, root: str) -> DataFrame:
    """Question, answer, context and passages of every row as plain judge-ready text."""
    qa = qa_by_row(Tables(spark, root).qa_rows.select("row_id", "question", "answer", "context", "retrieval_context"))
    return qa.select("row_id", coerce_string("question").alias("question_text"),
                     coerce_string("answer").alias("answer_text"),
                     coerce_string("context").alias("context_text"),
                     coerce_list("retrieval_context").alias("passages_text"))


def strip_text(spark: SparkSession, root: str) -> DataFrame:
    """Questions and answers without leading and trailing Unicode white space."""
    qa = qa_by_row(Tables(spark, root).qa_rows.select("row_id", "question", "answer"))
    q, a = strip_ws("question"), strip_ws("answer")
    changed = ~q.eqNullSafe(F.col("question")) | ~a.eqNullSafe(F.col("answer"))
    return qa.select("row_id", q.alias("question"), a.alias("answer"), changed.alias("changed"))


def context_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: golden rows, how many carry context, and whether that enables context metrics."""
    return coverage_of(Tables(spark, root).qa_rows)


def select_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The metrics evaluation of each dataset runs, with their thresholds."""
    t = Tables(spark, root)
    return dataset_metrics(coverage_of(t.qa_rows), t.metric_defs)


def split_rows(qa_rows: DataFrame, *splits: str) -> DataFrame:
    """One row per row_id of the given splits."""
    return qa_by_row(qa_rows.where(F.col("split").isin(*splits)))


def sample_eval(spark: SparkSession, root: str, n: int = SAMPLE_N, seed: int = DEFAULT_SEED) -> DataFrame:
    """The seeded evaluation sample: per dataset the n golden rows with the smallest md5 key."""
    golden = split_rows(Tables(spark, root).qa_rows.select("row_id", "dataset", "split"), GOLDEN)
    keyed = golden.withColumn("k", seeded_key("row_id", seed))
    return (top_k(keyed, ["dataset"], [F.col("k"), F.col("row_id")], n, "draw")
            .select("dataset", "row_id", F.col("draw").cast("int").alias("draw")))


def sample_eval_by_category(spark: SparkSession, root: str, quota: int = CATEGORY_QUOTA,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded sample with a quota of golden rows from each repair category of each dataset."""
    golden = split_rows(Tables(spark, root).qa_rows.select("row_id", "dataset", "split", "category"), GOLDEN)
    keyed = golden.where(F.col("category").isNotNull()).withColumn("k", seeded_key("row_id", seed))
    return (top_k(keyed, ["dataset", "category"], [F.col("k"), F.col("row_id")], quota, "draw")
            .select("dataset", "category", "row_id", F.col("draw").cast("int").alias("draw")))


def shuffle_positions(rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``position``: a seeded permutation 0..n-1 of the rows of each dataset."""
    keyed = rows.withColumn("_k", seeded_key("row_id", seed))
    return rank_within(keyed, ["dataset"], [F.col("_k"), F.col("row_id")], "position").drop("_k")


def shuffle_train(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every training row with its seeded shuffle position within its dataset."""
    train = split_rows(Tables(spark, root).qa_rows.select("row_id", "dataset", "split"), TRAIN)
    return shuffle_positions(train, seed).select("dataset", "row_id", "position")


def validate_rows(qa_rows: DataFrame) -> DataFrame:
    """Deduplicated rows with stripped question and answer, a valid flag and a reason."""
    q, a = strip_ws("question"), strip_ws("answer")
    ok_q = q.isNotNull() & (F.length(q) > 0)
    ok_a = a.isNotNull() & (F.length(a) > 0)
    reason = (F.when(ok_q & ok_a, F.lit(None).cast("string"))
              .when(~ok_q, F.lit("missing_question")).otherwise(F.lit("missing_answer")))
    rows = qa_by_row(qa_rows.select("row_id", "dataset", "split", "category", "question", "answer", "context"))
    return rows.select(
        "row_id", "dataset", "split", "category", q.alias("question"), a.alias("answer"), "context",
        (ok_q & ok_a).alias("valid"), reason.alias("reason"))


INGESTED = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("dataset", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("question", T.StringType()),
    T.StructField("answer", T.StringType()), T.StructField("context", T.StringType()),
    T.StructField("valid", T.BooleanType()), T.StructField("reason", T.StringType()),
    T.StructField("split", T.StringType()),
])


def ingest(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Land dataset rows from the Parquet folder ``source`` into ``out``.

    Valid rows go to ``out/clean`` partitioned by split; invalid rows with their reason go to
    ``out/quarantine``. The result is read back from what was written.
    """
    landed = spark.read.schema(QA_ROWS).parquet(source)
    checked = validate_rows(landed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (checked.where(F.col("valid")).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("split").parquet(f"{out}/clean"))
        checked.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/quarantine")
    finally:
        checked.unpersist()
    clean = spark.read.schema(INGESTED).parquet(f"{out}/clean")
    quarantine = spark.read.schema(INGESTED).parquet(f"{out}/quarantine")
    return clean.unionByName(quarantine).select(
        "row_id", "dataset", "split", "category", "question", "answer", "context", "valid", "reason")


def ingest_qa_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land qa_rows: drop repeats, strip, validate, write clean rows by split, quarantine the rest."""
    from tuneval.sources.tables import table_path
    return ingest(spark, table_path(root, "qa_rows"), out or work_dir(spark, "ingest_qa_dataset", root))


def ingest_records(records: DataFrame, out: str) -> DataFrame:
    """Land raw JSON records of datasets that each name their fields in their own way.

    A dataset's question, answer and context are the first of their aliases that any of its records
    fills. Valid records go to ``out/clean`` by split, others with their reason to ``out/quarantine``,
    and the chosen fields of each dataset to ``out/fields``. Returns what was written.
    """
    spark = records.sparkSession
    parsed = (records.select("record_id", "dataset", "split", "record").distinct()
              .withColumn("r", record_fields("record")).select("record_id", "dataset", "split", "r.*"))
    parsed.write.parquet(f"{out}/parsed")
    parsed = spark.read.schema(parsed.schema).parquet(f"{out}/parsed")

    first_filled = lambda aliases: F.coalesce(*(F.when(F.max(F.array_contains("filled", a)), F.lit(a)) for a in aliases))
    fields = parsed.groupBy("dataset").agg(first_filled(QUESTION_ALIASES).alias("question_field"),
                                           first_filled(ANSWER_ALIASES).alias("answer_field"),
                                           first_filled(CONTEXT_ALIASES).alias("context_field"))
    fields.write.parquet(f"{out}/fields")
    fields = spark.read.schema(fields.schema).parquet(f"{out}/fields").withColumnRenamed("dataset", "of")

    text = lambda role: F.when(F.col("readable"), F.coalesce(F.col("texts")[F.col(f"{role}_field")], F.lit("")))
    reason = (F.when(~F.col("readable"), F.lit("broken_record"))
              .when(F.col("question_field").isNull() | F.col("answer_field").isNull(), F.lit("no_fields"))
              .when(F.col("question") == "", F.lit("missing_question"))
              .when(F.col("answer") == "", F.lit("missing_answer")))
    checked = (parsed.join(per_run_table(fields), F.col("dataset").eqNullSafe(F.col("of")))
               .withColumns({"question": strip_ws(text("question")), "answer": strip_ws(text("answer")), "context": text("context")})
               .withColumn("reason", reason)
               .select("record_id", "dataset", "question", "answer", "context", F.col("reason").isNull().alias("valid"), "reason", "split"))
    checked.where("valid").write.partitionBy("split").parquet(f"{out}/clean")
    checked.where("not valid").write.parquet(f"{out}/quarantine")
    read = lambda part: spark.read.schema(checked.schema).parquet(f"{out}/{part}")
    return read("clean").unionByName(read("quarantine")).select(
        "record_id", "dataset", "split", "question", "answer", "context", "valid", "reason")


def ingest_source_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the raw records of further datasets, whatever their fields are called."""
    return ingest_records(Tables(spark, root).source_records, out or fresh_dir(spark, "source_records"))


def valid_sft_rows(qa_rows: DataFrame) -> DataFrame:
    """Distinct train and validation rows whose stripped question and answer are non-empty."""
    rows = split_rows(qa_rows.select("row_id", "dataset", "split", "question", "answer"), TRAIN, VALIDATION)
    return rows.where(has_text("question") & has_text("answer"))
