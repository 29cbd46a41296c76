"""Evaluation questions that also stand in training data, and what they do to a comparison of runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneval.functions.numeric import round_half_up
from tuneval.functions.text import WHITESPACE, has_text, strip_ws
from tuneval.operators.datasets import GOLDEN
from tuneval.operators.joins import per_run_table
from tuneval.plans.certainty import case_gains
from tuneval.plans.intake import TRAIN, valid_sft_rows
from tuneval.plans.reports import verdict_label
from tuneval.sources.tables import Tables

MAX_EDITS = 3


def comparable(question: str) -> Column:
    """The question in lower case, stripped, with one space for each run of white space."""
    spaces = "[" + "".join(f"\\u{ord(c):04x}" for c in WHITESPACE) + "]+"
    return F.lower(F.regexp_replace(strip_ws(question), spaces, " "))


def similar_texts(one: DataFrame, two: DataFrame, max_edits: int) -> DataFrame:
    """All pairs of a text of ``one`` and a text of ``two`` that ``max_edits`` insertions, deletions or replacements part.

    Both have distinct values in ``text``. The texts of ``two`` are cut into one segment more than there may be edits,
    so at least one is untouched: it stands in the other text, moved by ``max_edits`` places at most. Pairs
    with such a segment are measured inside the join, so that a segment of many texts makes no rows of its own.
    """
    parts = max_edits + 1
    begin = lambda size, i: F.floor(size * i / parts).cast("int")
    cut = (two.select(F.col("text").alias("two"), F.length("text").alias("size"))
           .select("two", "size", F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("part"))
           .withColumn("start", begin(F.col("size"), F.col("part")))
           .select("two", "size", "part", F.expr(f"substring(two, start + 1, cast(floor(size * (part + 1) / {parts}) as int) - start)").alias("segment")))
    places = (one.select(F.col("text").alias("one"), F.length("text").alias("length"))
              .select("*", F.explode(F.sequence(F.greatest(F.col("length") - max_edits, F.lit(0)), F.col("length") + max_edits)).alias("size"))
              .select("*", F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("part"))
              .withColumn("start", begin(F.col("size"), F.col("part")))
              .withColumn("width", begin(F.col("size"), F.col("part") + 1) - F.col("start"))
              .withColumn("low", F.greatest(F.col("start") - max_edits, F.lit(0)))
              .withColumn("high", F.least(F.col("start") + max_edits, F.col("length") - F.col("width")))
              .where("low <= high")
              .select("one", "size", "part", "width", F.explode(F.sequence("low", "high")).alias("at"))
              .select("one", "size", "part", F.expr("substring(one, at + 1, width)").alias("segment")).distinct())
    near = F.levenshtein("one", "two", max_edits) >= 0
    return (places.join(cut, ["size", "part", "segment"]).where(near).select("one", "two").distinct()
            .withColumn("distance", F.levenshtein("one", "two", max_edits)))


def find_leaks(qa_rows: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Golden questions within ``max_edits`` of a question that is trained on, by the training rows' dataset."""
    asked = (valid_sft_rows(qa_rows).where(F.col("split") == TRAIN).groupBy(F.col("dataset").alias("train_dataset"), comparable("question").alias("two"))
             .agg(F.count("*").alias("rows"), F.min("row_id").alias("first_row")))
    golden = (qa_rows.where((F.col("split") == GOLDEN) & has_text("question")).select("row_id", comparable("question").alias("one")).distinct())
    pairs = similar_texts(golden.select(F.col("one").alias("text")).distinct(), asked.select(F.col("two").alias("text")).distinct(), max_edits)
    found = (pairs.join(asked, "two").groupBy("one", "train_dataset")
             .agg(F.min(F.struct("distance", "first_row")).alias("nearest"), F.sum("rows").alias("n_train")))
    return golden.join(found, "one").select("row_id", "train_dataset", F.col("nearest.distance").alias("distance"), "n_train",
                                            F.col("nearest.first_row").alias("nearest_row_id"))


def leaked_questions(spark: SparkSession, root: str, max_edits: int = MAX_EDITS) -> DataFrame:
    """Golden evaluation questions that also stand, exactly or nearly, in training data."""
    return find_leaks(Tables(spark, root).qa_rows, max_edits)


def leak_free_comparison(spark: SparkSession, root: str, max_edits: int = MAX_EDITS) -> DataFrame:
    """Each tuned run's mean change in correctness, over all cases and over those that it wasn't trained on."""
    t = Tables(spark, root)
    trained = t.runs.select(F.col("run_id").alias("sft_run_id"), F.col("dataset").alias("train_dataset"))
    tuned = (t.runs.where((F.col("kind") == "tuned") & F.col("baseline_run_id").isNotNull()).select("run_id", "baseline_run_id", "sft_run_id")
             .join(per_run_table(trained), "sft_run_id", "left").drop("sft_run_id"))
    leaks = find_leaks(t.qa_rows, max_edits).select("row_id", "train_dataset", F.lit(True).alias("leaked"))
    cases = (case_gains(t).join(per_run_table(tuned), "run_id").join(leaks, ["row_id", "train_dataset"], "left")
             .select("run_id", "gain", F.coalesce("leaked", F.lit(False)).alias("leaked")))
    means = cases.groupBy("run_id").agg(F.count("*").alias("n_cases"), F.count_if("leaked").alias("n_leaked"), F.avg("gain").alias("change"),
                                        F.avg(F.when(~F.col("leaked"), F.col("gain"))).alias("clean_change"))
    label = lambda c: F.when(F.col(c).isNotNull(), verdict_label(round_half_up(F.col(c), 4)))
    return (tuned.join(means, "run_id", "left")
            .select("run_id", "baseline_run_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_cases", "n_leaked")), "change", "clean_change",
                    label("change").alias("verdict"), label("clean_change").alias("clean_verdict")))
