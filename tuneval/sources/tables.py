"""Explicit schemas and readers for the evaluation and fine-tuning tables.

Every reader passes an explicit schema, so no job pays for schema inference and a changed
file fails loudly instead of silently changing types. Only the columns a job selects are
read: Parquet column pruning and filter pushdown apply to every reader here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("adapter", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("judge", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("rubric_hash", T.StringType()),
    T.StructField("baseline_run_id", T.StringType()),
    T.StructField("sft_run_id", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("max_new_tokens", T.IntegerType()),
    T.StructField("sample_n", T.IntegerType()),
])

METRIC_DEFS = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("needs_context", T.BooleanType()),
    T.StructField("rubric", T.StringType()),
    T.StructField("reply_schema", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("score_scale", T.DoubleType()),
])

CHAT_TEMPLATES = T.StructType([
    T.StructField("template", T.StringType()),
    T.StructField("bos", T.StringType()),
    T.StructField("turn_open", T.StringType()),
    T.StructField("turn_close", T.StringType()),
    T.StructField("user_role", T.StringType()),
    T.StructField("model_role", T.StringType()),
])

QA_ROWS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("question", T.StringType()),
    T.StructField("answer", T.StringType()),
    T.StructField("context", T.StringType()),
    T.StructField("retrieval_context", T.ArrayType(T.StringType())),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

GENERATIONS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("generated_answer", T.StringType()),
    T.StructField("prompt_tokens", T.IntegerType()),
    T.StructField("new_tokens", T.IntegerType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("error", T.StringType()),
])

METRIC_SCORES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("rubric_hash", T.StringType()),
])

JUDGE_CALLS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("purpose", T.StringType()),
    T.StructField("judge", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("prompt_chars", T.IntegerType()),
    T.StructField("max_tokens", T.IntegerType()),
    T.StructField("tokens", T.LongType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
])

CHECKPOINT_LINES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TOKEN_LOSSES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("loss", T.ArrayType(T.DoubleType())),
    T.StructField("mask", T.ArrayType(T.BooleanType())),
])

CONVERSATIONS = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("turn", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("text", T.StringType()),
])

SOURCE_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("record", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "runs": RUNS,
    "metric_defs": METRIC_DEFS,
    "chat_templates": CHAT_TEMPLATES,
    "qa_rows": QA_ROWS,
    "generations": GENERATIONS,
    "metric_scores": METRIC_SCORES,
    "judge_calls": JUDGE_CALLS,
    "checkpoint_lines": CHECKPOINT_LINES,
    "token_losses": TOKEN_LOSSES,
    "conversations": CONVERSATIONS,
    "context_runs": RUNS,
    "context_generations": T.StructType([*GENERATIONS.fields, T.StructField("prompt", T.StringType())]),
    "context_calls": JUDGE_CALLS,
    "source_records": SOURCE_RECORDS,
}


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_split(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Question/answer rows of one split from a Parquet folder (the landed qa_rows table, or the
    clean table ``ingest`` writes, where ``split`` is a partition column and the filter prunes
    whole folders)."""
    return spark.read.schema(QA_ROWS).parquet(path).where(F.col("split") == split)


class Tables:
    """Lazy accessors for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
