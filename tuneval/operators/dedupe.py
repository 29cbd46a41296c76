"""Removing landed copies of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_copies(df: DataFrame) -> DataFrame:
    """Collapse exact repeats.

    The landed tables promise that rows equal in their key are identical copies, so after
    projecting the columns a job needs, a plain ``distinct`` leaves one row per key. It runs as
    a hash aggregate with map-side partial deduplication, and because the projection comes
    first, the Parquet scan reads only the needed columns.
    """
    return df.distinct()
