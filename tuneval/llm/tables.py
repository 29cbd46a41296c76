"""Reading inputs, landing intermediate tables and cutting Arrow batches to size."""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneval.session import fresh_dir

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs only the tasks it was running, and it gives
    the planner the table's true size for later joins.
    """
    path = fresh_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_ids(df: DataFrame, ids: DataFrame, how: str = "left_semi", most_sent: int = 5_000_000) -> DataFrame:
    """Join ``df`` by ``doc_id`` with the landed table ``ids``, which has few numbers in each row.

    Up to ``most_sent`` rows go to all executors, so texts stay where they are; more of them are
    joined by a shuffle.
    """
    return df.join(F.broadcast(ids) if ids.count() <= most_sent else ids, "doc_id", how)


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the documents whose labels are never learned from: one fold by CRC-32 of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


@contextmanager
def short_batches(spark: SparkSession, size: str = "2m") -> Iterator[None]:
    """Jobs that run inside send rows to Python in batches of about ``size``, unless the session sets a size itself.

    Each running task holds a batch both in the executor's JVM and in its Python worker, and neither gives all of that
    memory back. Spark's default lets a batch of long texts grow to 64 MB.
    """
    if spark.conf.get(BATCH_BYTES, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES)


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text",
                  max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of text, or a single longer text.

    Array code over texts needs many bytes of memory for each byte of text; this bounds it.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start)


def worker_cache(name: str) -> dict:
    """A dictionary that lives as long as the Python worker process.

    Functions pickled by value get new globals in each task; a module entry in ``sys.modules``
    outlives them, so that loaded tokenizers and other costly values are reused between tasks.
    """
    key = f"_tuneval_llm_{name}"
    if key not in sys.modules:
        sys.modules[key] = types.ModuleType(key)
        sys.modules[key].values = {}
    return sys.modules[key].values
