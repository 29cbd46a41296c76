"""Recurring patterns in the error messages of judge calls, scores and generations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneval.functions.text import WHITESPACE, has_text, strip_ws
from tuneval.operators.dedupe import drop_copies
from tuneval.sources.tables import Tables

BLANK = "<*>"
MIN_VARIANTS = 5


def message_patterns(messages: DataFrame, min_variants: int = MIN_VARIANTS) -> DataFrame:
    """(message, pattern) for distinct, non-blank values of ``message``.

    Every run of letters, digits, ``_``, ``.`` and ``-`` that holds a digit becomes a blank. So does a word where at least
    ``min_variants`` messages are equal in all other words, as with names. Two names that only change together stay.
    """
    spaces = "[" + "".join(f"\\u{ord(c):04x}" for c in WHITESPACE) + "]+"
    # Looked for at the start of words only, so that very long ones take no more time than others.
    masked = F.regexp_replace(strip_ws("message"), r"(?<![\p{L}_.-])[\p{L}_.-]*+\p{N}[\p{L}\p{N}_.-]*", BLANK)
    known = messages.select("message", F.regexp_replace(masked, spaces, " ").alias("masked"))
    # A message without one of its words is known by the hashes of the others, which takes no copies of the text.
    words = (known.select("masked").distinct().withColumn("words", F.split("masked", " "))
             .select("masked", F.size("words").alias("size"), F.posexplode("words").alias("at", "word"))
             .withColumn("hash", F.xxhash64("at", "word")))
    whole = words.groupBy("masked").agg(F.bit_xor("hash").alias("whole"))
    gaps = words.join(whole, "masked").select("masked", "size", "at", F.col("whole").bitwiseXOR(F.col("hash")).alias("others"))
    varied = gaps.groupBy("size", "at", "others").agg(F.count("*").alias("n")).where(F.col("n") >= min_variants).drop("n")
    blanks = gaps.join(varied, ["size", "at", "others"]).groupBy("masked").agg(F.collect_set("at").alias("blanks"))
    filled = F.transform(F.split("masked", " "), lambda word, at: F.when(F.array_contains("blanks", at), BLANK).otherwise(word))
    return known.join(blanks, "masked", "left").select("message", F.coalesce(F.array_join(filled, " "), "masked").alias("pattern"))


def error_patterns(spark: SparkSession, root: str, min_variants: int = MIN_VARIANTS) -> DataFrame:
    """Each recurring fault once, however its numbers, ids and names differ: where, how often and when it happened."""
    t = Tables(spark, root)
    sources = {
        "n_calls": t.judge_calls.select("run_id", "request_id", "attempt", F.col("ts").alias("at"), "error"),
        "n_scores": t.metric_scores.select("run_id", "row_id", "metric", "attempt", F.col("scored_at").alias("at"), "error"),
        "n_generations": t.generations.select("run_id", "row_id", F.col("finished_at").alias("at"), "error"),
    }
    counted = None
    for source, rows in sources.items():
        found = (drop_copies(rows.where(has_text("error"))).groupBy("run_id", F.col("error").alias("message"))
                 .agg(F.count("*").alias("n"), F.min("at").alias("first_at"), F.max("at").alias("last_at")).withColumn("source", F.lit(source)))
        counted = found if counted is None else counted.unionByName(found)
    # One row per run and message; written once, as the patterns are found among the messages and joined to them.
    counted = counted.checkpoint()
    patterns = message_patterns(counted.select("message").distinct(), min_variants)
    by_run = (counted.join(patterns, "message").groupBy("pattern", "run_id")
              .agg(*(F.sum(F.when(F.col("source") == s, F.col("n")).otherwise(0)).alias(s) for s in sources),
                   F.min("message").alias("example"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")))
    return by_run.groupBy("pattern").agg(
        F.count("*").alias("n_runs"), *(F.sum(s).alias(s) for s in sources), F.min("example").alias("example"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
