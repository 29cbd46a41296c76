"""Streaming sources: table rows arriving as Parquet files in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tuneval.sources.tables import SCHEMAS


def landing_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of rows of ``table`` from Parquet files landing in ``folder`` (explicit schema)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_available(stream: DataFrame, handle_batch, checkpoint: str, name: str) -> None:
    """Process everything available now, batch by batch, recording progress in ``checkpoint``.

    A restart with the same checkpoint resumes after the last committed batch; a batch that
    was being handled when the job stopped is handled again, so handlers must be idempotent.
    """
    query = (stream.writeStream.queryName(name).foreachBatch(handle_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
