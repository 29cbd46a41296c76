"""Large JSON arrays of objects, read by many tasks.

Spark splits a text file at any line separator. With ``}`` as the separator, each byte range of a
file yields whole fragments, but a fragment can start inside a string or deep inside a record. Both
follow from what stands before it: an odd number of quotes means inside a string, and the braces
outside strings give the depth. So each range adds up its own quotes and braces, for either way it may start;
one row per range then tells where each starts, and fragments are put together into records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANGE = ["file", "range"]


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def _opened(text: Column) -> Column:
    """Opening braces outside strings, for text without escapes that starts outside a string."""
    return _count(F.regexp_replace(text, '"[^"]*("|$)', ""), "{")


def _fragments(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """The files' text up to each ``}``, with the quotes and braces of its range so far.

    ``odd`` says whether the range has an odd number of quotes up to here; ``depth_out`` and ``depth_in`` are the
    braces opened less those closed, if the range starts outside or inside a string.
    """
    schema = T.StructType([T.StructField("value", T.StringType()), *columns.fields])
    plain = F.regexp_replace("value", r"(?s)\\.", "")
    rows = (spark.read.schema(schema).option("lineSep", "}").text(path)
            .select(*columns.names, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"),
                    F.monotonically_increasing_id().alias("at"), "value", plain.alias("plain"))
            .select("*", _count(F.col("plain"), '"').alias("quotes"), _opened(F.col("plain")).alias("opened_out"),
                    _opened(F.concat(F.lit('"'), "plain")).alias("opened_in")).drop("plain"))
    so_far = Window.partitionBy(*RANGE).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("odd", F.sum("quotes").over(so_far) % 2 == 1)
    began_odd = F.col("odd") != (F.col("quotes") % 2 == 1)
    # A brace inside a string closes nothing.
    outside = F.when(began_odd, F.col("opened_in")).otherwise(F.col("opened_out")) - F.when(F.col("odd"), 0).otherwise(1)
    inside = F.when(began_odd, F.col("opened_out")).otherwise(F.col("opened_in")) - F.when(F.col("odd"), 1).otherwise(0)
    return (rows.withColumn("depth_out", F.sum(outside).over(so_far)).withColumn("depth_in", F.sum(inside).over(so_far))
            .drop("quotes", "opened_out", "opened_in"))


def read_json_arrays(spark: SparkSession, path: str, record: T.StructType,
                     columns: T.StructType = T.StructType([])) -> DataFrame:
    """Every record of the JSON array files under ``path``, with its zero-based position ``idx`` in its file's array.

    Each file holds one well-formed array of objects, on one line or many. ``columns`` are those that the folders'
    names hold (``run_id=...``). An array without objects gives no row; fields that a record lacks are null.
    """
    # Written once: the ranges' totals and the fragments themselves then come from the same rows.
    fragments = _fragments(spark, path, columns).checkpoint()
    before = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (fragments.groupBy(*RANGE).agg(F.max_by(F.struct("odd", "depth_out", "depth_in"), "at").alias("last"))
              .withColumn("inside", F.coalesce(F.sum(F.col("last.odd").cast("int")).over(before), F.lit(0)) % 2 == 1)
              .withColumn("change", F.when(F.col("inside"), F.col("last.depth_in")).otherwise(F.col("last.depth_out")))
              .select(*RANGE, "inside", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("depth")))
    depth = F.col("depth") + F.when(F.col("inside"), F.col("depth_in")).otherwise(F.col("depth_out"))
    placed = fragments.join(ranges, RANGE).withColumn("ends", (depth == 0).cast("long"))

    # A record's position is the number of records that ended before it.
    ended = (placed.groupBy(*RANGE).agg(F.sum("ends").alias("n"))
             .select(*RANGE, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    in_range = Window.partitionBy(*RANGE).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    numbered = placed.withColumn("idx", F.sum("ends").over(in_range) - F.col("ends")).join(ended, RANGE)
    whole = (numbered.groupBy(*columns.names, "file", (F.col("idx") + F.col("earlier")).alias("idx"))
             .agg(F.array_sort(F.collect_list(F.struct("range", "at", "value"))).alias("parts"), F.max("ends").alias("ends"))
             .where("ends = 1"))
    text = F.concat(F.regexp_replace(F.array_join("parts.value", "}"), r"^[^{]*", ""), F.lit("}"))
    return whole.select(*columns.names, "idx", F.from_json(text, record).alias("r")).select(*columns.names, "idx", "r.*")
