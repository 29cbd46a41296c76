"""How far a tuned run's change in correctness could come from the choice of its cases."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneval.functions.numeric import round_half_up
from tuneval.operators.joins import per_run_table
from tuneval.operators.scores import CORRECTNESS, effective_scores
from tuneval.plans.reports import verdict_label
from tuneval.sources.tables import Tables

# Gains are added up as whole numbers of this unit, so that the order of rows doesn't matter.
UNIT = 1_000_000_000


def case_gains(t: Tables) -> DataFrame:
    """``gain``: by how much each case of a tuned run scores above the same case of its baseline in correctness."""
    tuned = t.runs.where((F.col("kind") == "tuned") & F.col("baseline_run_id").isNotNull()).select("run_id", "baseline_run_id")
    scores = effective_scores(t.metric_scores.where(F.col("metric") == CORRECTNESS)).select("run_id", "row_id", "score")
    base = scores.select(F.col("run_id").alias("baseline_run_id"), "row_id", F.col("score").alias("base_score"))
    return (scores.join(per_run_table(tuned), "run_id").join(base, ["baseline_run_id", "row_id"])
            .select("run_id", "row_id", (F.col("score") - F.col("base_score")).alias("gain")))


def resampled_means(gains: DataFrame, draws: int, seed: int) -> DataFrame:
    """The mean gain of each run in each of ``draws`` samples of its cases with replacement.

    How often a case is in a sample follows from a hash of its id and the sample's number, with the Poisson
    distribution that drawing from many cases leads to. So all samples are made in one pass, the same for any
    partitioning, and only sums are shuffled. A sample without cases has no row.
    """
    chance = F.pmod(F.xxhash64(F.lit(seed), "run_id", "row_id", "draw"), F.lit(1 << 40)) / float(1 << 40)
    at_most = [sum(math.exp(-1) / math.factorial(i) for i in range(k + 1)) for k in range(12)]
    times = sum(((F.col("chance") >= F.lit(p)).cast("long") for p in at_most), F.lit(0).cast("long"))
    return (gains.select("run_id", "row_id", F.round(F.col("gain") * UNIT).cast("long").alias("units"),
                         F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("draw"))
            .withColumn("chance", chance).withColumn("times", times).where("times > 0")
            .groupBy("run_id", "draw").agg((F.sum(F.col("units") * F.col("times")) / F.sum("times") / UNIT).alias("mean")))


def verdict_certainty(spark: SparkSession, root: str, draws: int = 2000, seed: int = 42) -> DataFrame:
    """Each tuned run's change in mean correctness with its 95% interval, and how many samples give the same verdict."""
    gains = case_gains(Tables(spark, root))
    verdict = lambda c: verdict_label(round_half_up(F.col(c), 4))
    runs = (gains.groupBy("run_id").agg(F.count("*").alias("n_cases"), F.avg("gain").alias("change"), F.min("gain").alias("least"), F.max("gain").alias("most"))
            .withColumn("verdict", verdict("change")))
    spread = (resampled_means(gains, draws, seed).join(per_run_table(runs.select("run_id", "verdict")), "run_id").groupBy("run_id")
              .agg(F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"), F.avg((verdict("mean") == F.col("verdict")).cast("double")).alias("certainty")))
    inside = lambda c: F.least(F.greatest(c, F.col("least")), F.col("most"))
    return runs.join(spread, "run_id").select("run_id", "n_cases", "change", inside(F.col("ends")[0]).alias("low"), inside(F.col("ends")[1]).alias("high"),
                                              "verdict", "certainty")
