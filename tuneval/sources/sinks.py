"""Table sinks: idempotent appends and per-partition overwrites on plain Parquet folders.

Without a transactional table format, exactly-once appends come from keys: a batch is
anti-joined with the keys already in the table before it is appended, so repeating a batch
(a retried job, a restarted stream) adds nothing. Only key columns of the existing table are
read for that check.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def existing_table(spark: SparkSession, path: str, like: DataFrame) -> DataFrame | None:
    """The table at ``path`` read with the schema of ``like``, or None when nothing is there yet."""
    try:
        return spark.read.schema(like.schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_new(df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose key is not yet in the table at ``path``.

    ``df`` must hold one row per key. The existing table is read with the schema of ``df``
    and only its key columns are scanned.
    """
    new = df
    existing = existing_table(df.sparkSession, path, df)
    if existing is not None:
        new = df.join(existing.select(*keys), keys, "left_anti")
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def save_finished(df: DataFrame, path: str) -> None:
    """Append ``df`` so that each task's rows stay once the task has ended, even if the job is stopped later.

    A task that is repeated while it ends may leave its rows twice, so readers must drop repeated keys.
    """
    df.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written from ``like``, with its schema and column order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
