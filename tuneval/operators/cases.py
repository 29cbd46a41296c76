"""Case-level operators: a run's cases, its chosen answers, and per-case scores.

A run's cases are the distinct row_ids of its generations. Facts about a case come from
several tables keyed by (run_id, row_id); instead of joining them one by one, the tables are
unioned into one narrow shape and reduced with a single groupBy, which costs one shuffle with
map-side partial aggregation, whatever the number of sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tuneval.operators.dedupe import drop_copies
from tuneval.operators.joins import per_run_table
from tuneval.operators.scores import CORRECTNESS, RELEVANCY

CASE_KEY = ["run_id", "row_id"]


def chosen_answer(prefix: str = "") -> Column:
    """Aggregate picking, among rows with a non-null answer, the latest by finished_at.

    Equal times go to the smaller text. The struct's first field orders by time descending.
    """
    ok = F.col(f"{prefix}generated_answer").isNotNull()
    return F.min(F.when(ok, F.struct(
        (-F.unix_micros(F.col(f"{prefix}finished_at"))).alias("neg_t"),
        F.col(f"{prefix}generated_answer").alias("answer"),
        F.col(f"{prefix}new_tokens").alias("new_tokens"),
        F.col(f"{prefix}finished_at").alias("finished_at"))))


def run_cases(generations: DataFrame) -> DataFrame:
    """Distinct (run_id, row_id) of generations."""
    return generations.select(*CASE_KEY).distinct()


def chosen_answers(generations: DataFrame) -> DataFrame:
    """Per case: the chosen answer (null if every attempt failed) and its new_tokens."""
    return (generations.groupBy(*CASE_KEY).agg(chosen_answer().alias("c"))
            .select(*CASE_KEY, F.col("c.answer").alias("answer"),
                    F.col("c.new_tokens").alias("new_tokens")))


_FACT = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("is_case", T.BooleanType()),
    T.StructField("generated_answer", T.StringType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("new_tokens", T.IntegerType()),
    T.StructField("metric", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])


def _facts(generations: DataFrame, metric_scores: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    null = {f.name: F.lit(None).cast(f.dataType) for f in _FACT.fields}
    g = generations.select(
        *CASE_KEY, F.lit(True).alias("is_case"), "generated_answer", "finished_at", "new_tokens",
        null["metric"].alias("metric"), null["attempt"].alias("attempt"), null["score"].alias("score"))
    s = (metric_scores.where(F.col("metric").isin(*metrics) & F.col("score").isNotNull())
         .select(*CASE_KEY, F.lit(False).alias("is_case"), null["generated_answer"].alias("generated_answer"),
                 null["finished_at"].alias("finished_at"), null["new_tokens"].alias("new_tokens"),
                 "metric", "attempt", "score"))
    return g.unionByName(s)


def case_scores(generations: DataFrame, metric_scores: DataFrame,
                metrics: tuple[str, ...] = (RELEVANCY, CORRECTNESS),
                with_answer: bool = True) -> DataFrame:
    """One row per case of generations with its chosen answer and effective scores.

    For each metric m in ``metrics`` the columns are ``m_score`` (null when missing); the
    caller decides on the 0.0 fill. Scores of cases outside generations are dropped.
    """
    aggs = [F.max("is_case").alias("is_case")]
    if with_answer:
        aggs.append(chosen_answer().alias("c"))
    for i, m in enumerate(metrics):
        aggs.append(F.max_by("score", F.when(F.col("metric") == m, F.col("attempt"))).alias(f"s{i}"))
    out = (_facts(generations, metric_scores, metrics).groupBy(*CASE_KEY).agg(*aggs)
           .where(F.col("is_case")))
    cols = [*CASE_KEY]
    if with_answer:
        cols += [F.col("c.answer").alias("answer"), F.col("c.new_tokens").alias("new_tokens")]
    cols += [F.col(f"s{i}").alias(f"{m}_score") for i, m in enumerate(metrics)]
    return out.select(*cols)


def relevancy_correctness(generations: DataFrame, metric_scores: DataFrame,
                          with_answer: bool = True) -> DataFrame:
    """Cases with relevancy and correctness (0.0 when missing) and missing flags."""
    wide = case_scores(generations, metric_scores, (RELEVANCY, CORRECTNESS), with_answer)
    r, c = F.col(f"{RELEVANCY}_score"), F.col(f"{CORRECTNESS}_score")
    extra = ["answer"] if with_answer else []
    return wide.select(*CASE_KEY, *extra,
                       F.coalesce(r, F.lit(0.0)).alias("relevancy"),
                       F.coalesce(c, F.lit(0.0)).alias("correctness"),
                       r.isNull().alias("relevancy_missing"),
                       c.isNull().alias("correctness_missing"))


def tuned_pairs(runs: DataFrame, kind_tuned: bool = True) -> DataFrame:
    """(tuned_run_id, baseline_run_id) for tuned runs that name a baseline."""
    r = runs.where(F.col("baseline_run_id").isNotNull())
    if kind_tuned:
        r = r.where(F.col("kind") == "tuned")
    return r.select(F.col("run_id").alias("tuned_run_id"), "baseline_run_id")


def pair_sides(case_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Case rows tagged by comparison: ``tuned_run_id`` and ``is_tuned``.

    A tuned run's cases are the tuned side of its own comparison; a baseline run's cases are
    the baseline side of every tuned run that names it. Grouping the result by
    (tuned_run_id, row_id) puts both sides of a case together in one pass over ``case_rows``,
    where a self-join would compute the case table twice. The role table has at most two rows
    per tuned run, so it is broadcast.
    """
    pairs = tuned_pairs(runs)
    roles = (pairs.select(F.col("tuned_run_id").alias("run_id"), "tuned_run_id", F.lit(True).alias("is_tuned"))
             .unionByName(pairs.select(F.col("baseline_run_id").alias("run_id"), "tuned_run_id",
                                       F.lit(False).alias("is_tuned"))))
    return case_rows.join(per_run_table(roles), "run_id")


def side(value: str, tuned: bool) -> Column:
    """Aggregate: ``value`` from the tuned (or baseline) side of a (tuned_run_id, row_id) group.

    A group holds at most one row per side; collecting keeps the aggregate hash-based for text.
    """
    pick = F.col("is_tuned") if tuned else ~F.col("is_tuned")
    return F.get(F.collect_list(F.when(pick, F.col(value))), 0)


def has_side(tuned: bool) -> Column:
    """Aggregate: does the group have a row on the tuned (or baseline) side?"""
    return F.max(F.col("is_tuned") if tuned else ~F.col("is_tuned"))


def qa_by_row(qa_rows: DataFrame) -> DataFrame:
    """One row per row_id of the landed dataset rows (repeats are identical copies).

    Select the needed columns first: only those are then read and compared.
    """
    return drop_copies(qa_rows)
