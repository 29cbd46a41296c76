"""Run reports: summaries, per-case scores, triage, best and worst cases, deltas and verdicts.

Every job reads whole tables under ``root`` and returns a DataFrame. Tables that grow
(generations, metric_scores, qa_rows) are only ever grouped or joined on their keys; the
fixed tables (runs, metric_defs) are joined as dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tuneval.functions.numeric import round_half_up
from tuneval.functions.text import first_code_points
from tuneval.operators import cases as C
from tuneval.operators.datasets import context_coverage, run_metrics
from tuneval.operators.dedupe import drop_copies
from tuneval.operators.joins import per_run_table
from tuneval.operators.ranking import rank_within, top_k
from tuneval.operators.scores import (CORRECTNESS, DEFAULT_THRESHOLD, effective_scores,
                                      merge_attempts, summarize)
from tuneval.sources.tables import Tables

EVAL_KINDS = ("baseline", "tuned")
PASSING_MIN = 0.60
TOP_K = 5
INSPECT_K = 3
# Verdict thresholds on the change in mean correctness, and their labels.
SIGNIFICANT, MODERATE = 0.15, 0.05
SIGNIFICANT_LABEL = "SIGNIFICANT IMPROVEMENT"
MODERATE_LABEL = "MODERATE IMPROVEMENT"
FLAT_LABEL = "MARGINAL / FLAT"
DEFAULT_MAX_NEW_TOKENS = 256


def verdict_label(change):
    """The verdict for a (rounded) change in mean correctness; regressions count as flat."""
    return (F.when(change >= F.lit(SIGNIFICANT), F.lit(SIGNIFICANT_LABEL))
            .when(change >= F.lit(MODERATE), F.lit(MODERATE_LABEL))
            .otherwise(F.lit(FLAT_LABEL)))


# ---------------------------------------------------------------- summaries

def metric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run and metric: mean effective score, share passing the run's threshold, count."""
    t = Tables(spark, root)
    return summarize(effective_scores(t.metric_scores), t.runs).select(
        "run_id", "metric", "avg_score", "pass_rate", "n")


def merge_scores(spark: SparkSession, root: str) -> DataFrame:
    """One row per run, case and metric: the latest successful attempt, else the latest failure."""
    return merge_attempts(Tables(spark, root).metric_scores)


def category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per run, repair category and metric: count, mean and pass rate of effective scores."""
    t = Tables(spark, root)
    cat = C.qa_by_row(t.qa_rows.select("row_id", "category"))
    eff = effective_scores(t.metric_scores).join(cat, "row_id", "left")
    return summarize(eff, t.runs, by=["category"]).select(
        "run_id", "category", "metric", "n", "avg_score", "pass_rate")


def approx_score_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p10, p50 and p90 of effective scores per run and metric (rank error 1/accuracy)."""
    eff = effective_scores(Tables(spark, root).metric_scores)
    q = F.percentile_approx("score", [0.1, 0.5, 0.9], accuracy)
    return (eff.groupBy("run_id", "metric").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("run_id", "metric", "n", F.col("q")[0].alias("p10"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")))


def run_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation runs of each dataset ranked by mean correctness (ties by run_id)."""
    t = Tables(spark, root)
    eff = effective_scores(t.metric_scores.where(F.col("metric") == CORRECTNESS))
    per_run = eff.groupBy("run_id").agg(F.avg("score").alias("correctness_avg"),
                                        F.count(F.lit(1)).alias("n"))
    runs = t.runs.where(F.col("kind").isin(*EVAL_KINDS)).select("run_id", "dataset", "kind")
    # One row per run: the window holds a dataset's runs, bounded by the runs table.
    w = F.row_number().over(Window.partitionBy("dataset").orderBy(F.col("correctness_avg").desc(), F.col("run_id")))
    return (per_run.join(runs, "run_id").withColumn("rank", w.cast("int"))
            .select("dataset", "rank", "run_id", "kind", "correctness_avg", "n"))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per evaluation run: model, dataset, judge, threshold, cases, and cases whose every score failed."""
    t = Tables(spark, root)
    return run_facts(t.runs, t.generations, t.metric_scores)


def run_facts(runs: DataFrame, generations: DataFrame, metric_scores: DataFrame) -> DataFrame:
    """Per evaluation run with cases: run facts, case count, and cases whose every score failed."""
    g = generations.select("run_id", "row_id", F.lit(True).alias("is_case"),
                           F.lit(False).alias("has_row"), F.lit(False).alias("ok"))
    s = metric_scores.select("run_id", "row_id", F.lit(False).alias("is_case"),
                             F.lit(True).alias("has_row"), F.col("score").isNotNull().alias("ok"))
    per_case = (g.unionByName(s).groupBy("run_id", "row_id")
                .agg(F.max("is_case").alias("is_case"), F.max("has_row").alias("has_row"),
                     F.max("ok").alias("ok"))
                .where(F.col("is_case")))
    per_run = per_case.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(F.col("has_row") & ~F.col("ok")).alias("n_failed"))
    r = runs.where(F.col("kind").isin(*EVAL_KINDS)).select("run_id", "model", "dataset", "judge", "threshold")
    return r.join(per_run, "run_id").select(
        "run_id", "model", "dataset", "judge", "threshold", "n_samples", "n_failed")


def per_case_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per run and case: the question's first 100 characters and a map of its scores at 3 places."""
    t = Tables(spark, root)
    return case_score_maps(t.generations, t.metric_scores, t.qa_rows)


def case_score_maps(generations: DataFrame, metric_scores: DataFrame, qa_rows: DataFrame) -> DataFrame:
    """Per run and case: the question's first 100 code points and a map of scores at 3 places."""
    eff = effective_scores(metric_scores)
    g = generations.select("run_id", "row_id", F.lit(True).alias("is_case"),
                           F.lit(None).cast("string").alias("metric"), F.lit(None).cast("double").alias("score"))
    s = eff.select("run_id", "row_id", F.lit(False).alias("is_case"), "metric", "score")
    entry = F.when(F.col("metric").isNotNull(), F.struct("metric", round_half_up("score", 3).alias("score")))
    per_case = (g.unionByName(s).groupBy("run_id", "row_id")
                .agg(F.max("is_case").alias("is_case"),
                     F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("scores"))
                .where(F.col("is_case")))
    q = C.qa_by_row(qa_rows.select("row_id", "question"))
    return (per_case.join(q, "row_id", "left")
            .select("run_id", "row_id", first_code_points("question", 100).alias("question"), "scores"))


def generation_truncation(spark: SparkSession, root: str) -> DataFrame:
    """Per run: chosen answers, how many hit the new-token cap, and that share."""
    t = Tables(spark, root)
    ans = C.chosen_answers(t.generations).where(F.col("answer").isNotNull())
    cap = t.runs.select("run_id", F.coalesce("max_new_tokens", F.lit(DEFAULT_MAX_NEW_TOKENS)).alias("cap"))
    cap_col = F.coalesce(F.col("cap"), F.lit(DEFAULT_MAX_NEW_TOKENS))
    return (ans.join(cap, "run_id", "left").groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("n_answers"),
                 F.count_if(F.col("new_tokens") >= cap_col).alias("n_truncated"))
            .withColumn("truncated_share", F.col("n_truncated") / F.col("n_answers")))


def latest_generations(spark: SparkSession, root: str) -> DataFrame:
    """One generation per run and case: the latest successful answer, else the latest failure."""
    g = Tables(spark, root).generations
    ok = F.col("generated_answer").isNotNull()
    neg_t = (-F.unix_micros("finished_at")).alias("neg_t")
    # Success: latest time, then the smaller text. Failure: latest time, then the smaller error.
    success = F.min(F.when(ok, F.struct(neg_t, "generated_answer", "new_tokens", "finished_at", "error")))
    failure = F.min(F.when(~ok, F.struct(neg_t, "error", "generated_answer", "new_tokens", "finished_at")))
    n_rows = F.count_distinct(F.struct(*g.columns))
    out = g.groupBy("run_id", "row_id").agg(success.alias("s"), failure.alias("f"), n_rows.alias("n_attempts"))
    cols = ["generated_answer", "new_tokens", "finished_at", "error"]
    picked = [F.when(F.col("s").isNotNull(), F.col(f"s.{c}")).otherwise(F.col(f"f.{c}")).alias(c) for c in cols]
    return out.select("run_id", "row_id", *picked, "n_attempts")


def assign_index(spark: SparkSession, root: str) -> DataFrame:
    """Each case of each run with a dense zero-based index in row_id order."""
    cases = C.run_cases(Tables(spark, root).generations)
    return rank_within(cases, ["run_id"], [F.col("row_id")], "idx").select("run_id", "row_id", "idx")


# ---------------------------------------------------------------- metrics per case

def expand_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Every case of each run paired with every metric active for that run."""
    t = Tables(spark, root)
    return _expand(t).select("run_id", "row_id", "metric")


def _expand(t: Tables) -> DataFrame:
    active = run_metrics(t.runs, t.qa_rows, t.metric_defs)
    return C.run_cases(t.generations).join(per_run_table(active), "run_id")


def missing_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every run, case and active metric without a successful score: 'failed' or 'absent'."""
    t = Tables(spark, root)
    seen = (t.metric_scores.groupBy("run_id", "row_id", "metric")
            .agg(F.max(F.col("score").isNotNull()).alias("ok")))
    return (_expand(t).join(seen, ["run_id", "row_id", "metric"], "left")
            .where(F.col("ok").isNull() | ~F.col("ok"))
            .select("run_id", "row_id", "metric",
                    F.when(F.col("ok").isNull(), F.lit("absent")).otherwise(F.lit("failed")).alias("status")))


def build_test_cases(spark: SparkSession, root: str) -> DataFrame:
    """The judge's input per run and case: question, answer, expected answer, optional context list."""
    t = Tables(spark, root)
    return judge_inputs(t.generations, t.qa_rows, t.runs)


def judge_inputs(generations: DataFrame, qa_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and case: question, answer, expected answer, and a context list when enabled."""
    ans = C.chosen_answers(generations).select("run_id", "row_id", F.col("answer").alias("gen_answer"))
    cov = context_coverage(qa_rows).select("dataset", "has_context")
    run_ctx = runs.select("run_id", "dataset").join(cov, "dataset", "left").select("run_id", "has_context")
    qa = C.qa_by_row(qa_rows.select("row_id", "question", "answer", "context"))
    ctx_ok = F.coalesce(F.col("has_context"), F.lit(False)) & F.col("context").isNotNull() & (F.length("context") > 0)
    return (ans.join(per_run_table(run_ctx), "run_id", "left").join(qa, "row_id", "left")
            .select("run_id", "row_id",
                    F.coalesce("question", F.lit("")).alias("input"),
                    F.coalesce("gen_answer", F.lit("")).alias("actual_output"),
                    F.coalesce("answer", F.lit("")).alias("expected_output"),
                    F.when(ctx_ok, F.array("context")).alias("retrieval_context")))


# ---------------------------------------------------------------- comparisons

def attach_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every case of every run with relevancy and correctness (0.0 when missing) and missing flags."""
    t = Tables(spark, root)
    return C.relevancy_correctness(t.generations, t.metric_scores, with_answer=False)


def triage_of(runs: DataFrame, rc: DataFrame) -> DataFrame:
    """Tuned runs' cases of a case table with their cluster (A, B or C) at the run's threshold."""
    tuned = runs.where(F.col("kind") == "tuned").select(
        "run_id", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)).alias("t"))
    r, c, th = F.col("relevancy"), F.col("correctness"), F.col("t")
    cluster = (F.when((r >= th) & (c >= th), F.lit("A"))
               .when(r >= th, F.lit("B")).otherwise(F.lit("C")))
    return rc.join(tuned, "run_id").withColumn("cluster", cluster)


def triage(spark: SparkSession, root: str) -> DataFrame:
    """Tuned runs' cases in clusters: A both pass, B only relevancy passes, C everything else."""
    t = Tables(spark, root)
    rc = C.relevancy_correctness(t.generations, t.metric_scores, with_answer=False)
    return triage_of(t.runs, rc).select("run_id", "row_id", "relevancy", "correctness", "cluster")


def triage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per tuned run: cases per triage cluster, zeros included, and the total."""
    t = Tables(spark, root)
    rc = C.relevancy_correctness(t.generations, t.metric_scores, with_answer=False)
    return cluster_counts(triage_of(t.runs, rc))


def cluster_counts(triaged: DataFrame) -> DataFrame:
    """Per run: cases in each triage cluster, zeros included, and the total."""
    cl = F.col("cluster")
    return triaged.groupBy("run_id").agg(
        F.count_if(cl == "A").alias("n_a"), F.count_if(cl == "B").alias("n_b"),
        F.count_if(cl == "C").alias("n_c"), F.count(F.lit(1)).alias("n_total"))


def inspect_cluster(spark: SparkSession, root: str, cluster: str = "B", k: int = INSPECT_K) -> DataFrame:
    """The first k cases (by row_id, not score) of one triage cluster of each tuned run."""
    t = Tables(spark, root)
    rc = C.relevancy_correctness(t.generations, t.metric_scores, with_answer=True)
    picked = top_k(triage_of(t.runs, rc).where(F.col("cluster") == cluster), ["run_id"], [F.col("row_id")], k)
    qa = C.qa_by_row(t.qa_rows.select("row_id", "question", F.col("answer").alias("expected_answer")))
    return (picked.join(qa, "row_id", "left")
            .select("run_id", F.col("rank").cast("int").alias("rank"), "row_id", "question", "expected_answer",
                    F.col("answer").alias("finetuned_answer"), "relevancy", "correctness"))


def case_table(t: Tables) -> DataFrame:
    """Per run and case: chosen answer, relevancy and correctness (0.0 when missing)."""
    return C.relevancy_correctness(t.generations, t.metric_scores, with_answer=True)


def _qa_text(qa_rows: DataFrame) -> DataFrame:
    return C.qa_by_row(qa_rows.select("row_id", "question", F.col("answer").alias("expected_answer")))


def passing_answers(cases: DataFrame, runs: DataFrame, min_score: float = PASSING_MIN) -> DataFrame:
    """Tuned runs' cases with correctness >= ``min_score`` and both runs' answers, from a case table."""
    return (C.pair_sides(cases, runs).groupBy("tuned_run_id", "row_id")
            .agg(C.has_side(True).alias("t"), F.max(F.when(F.col("is_tuned"), F.col("relevancy"))).alias("relevancy"),
                 F.max(F.when(F.col("is_tuned"), F.col("correctness"))).alias("correctness"),
                 C.side("answer", True).alias("finetuned_answer"), C.side("answer", False).alias("baseline_answer"))
            .where(F.col("t") & (F.col("correctness") >= F.lit(min_score)))
            .drop("t").withColumnRenamed("tuned_run_id", "run_id"))


def passing_cases(spark: SparkSession, root: str) -> DataFrame:
    """Tuned runs' cases with correctness >= 0.60, with all answers and both scores."""
    t = Tables(spark, root)
    return (passing_answers(case_table(t), t.runs).join(_qa_text(t.qa_rows), "row_id", "left")
            .select("run_id", "row_id", "question", "expected_answer", "baseline_answer", "finetuned_answer",
                    "relevancy", "correctness"))


def best_of(cases: DataFrame, runs: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each tuned run's top k passing cases by correctness, with the number that passed; no answers yet."""
    pool = (cases.where(F.col("correctness") >= F.lit(PASSING_MIN))
            .join(per_run_table(C.tuned_pairs(runs).withColumnRenamed("tuned_run_id", "run_id")), "run_id")
            .select("run_id", "baseline_run_id", "row_id", "relevancy", "correctness"))
    sizes = pool.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_passing"))
    return top_k(pool, ["run_id"], [F.col("correctness").desc(), F.col("row_id")], k).join(per_run_table(sizes), "run_id")


def worst_of(cases: DataFrame, runs: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each tuned run's k lowest-correctness cases, with the run's case count; no answers yet."""
    tuned = (cases.join(per_run_table(runs.where(F.col("kind") == "tuned").select("run_id")), "run_id")
             .select("run_id", F.lit(None).cast("string").alias("baseline_run_id"), "row_id", "relevancy", "correctness"))
    sizes = tuned.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_cases"))
    return top_k(tuned, ["run_id"], [F.col("correctness"), F.col("row_id")], k).join(per_run_table(sizes), "run_id")


def answers_of(picked: DataFrame, generations: DataFrame) -> DataFrame:
    """The chosen answers to the picked cases, by their own runs and their baselines; only these answers are moved."""
    keys = picked.select(F.explode(F.array("run_id", "baseline_run_id")).alias("run_id"), "row_id").distinct()
    return C.chosen_answers(generations.join(keys, C.CASE_KEY, "left_semi"))


def with_texts(picked: DataFrame, answers: DataFrame, qa_rows: DataFrame) -> DataFrame:
    """Picked cases with question, expected answer and the answers of both runs."""
    tuned = answers.select("run_id", "row_id", F.col("answer").alias("finetuned_answer"))
    baseline = answers.select(F.col("run_id").alias("baseline_run_id"), "row_id", F.col("answer").alias("baseline_answer"))
    return (picked.withColumn("rank", F.col("rank").cast("int")).join(tuned, ["run_id", "row_id"], "left")
            .join(baseline, ["baseline_run_id", "row_id"], "left").join(_qa_text(qa_rows), "row_id", "left"))


BEST_COLUMNS = ("run_id", "rank", "row_id", "question", "expected_answer", "baseline_answer", "finetuned_answer",
                "relevancy", "correctness", "n_passing")
WORST_COLUMNS = ("run_id", "rank", "row_id", "question", "expected_answer", "finetuned_answer", "relevancy", "correctness", "n_cases")


def best_cases(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Each tuned run's top k passing cases by correctness, with the number that passed."""
    t = Tables(spark, root)
    # Checkpointed, as the few picked cases both choose the answers to read and receive them.
    best = best_of(C.relevancy_correctness(t.generations, t.metric_scores, with_answer=False), t.runs, k).checkpoint()
    return with_texts(best, answers_of(best, t.generations), t.qa_rows).select(*BEST_COLUMNS)


def worst_cases(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Each tuned run's k lowest-correctness cases, with the run's case count."""
    t = Tables(spark, root)
    worst = worst_of(C.relevancy_correctness(t.generations, t.metric_scores, with_answer=False), t.runs, k).checkpoint()
    return with_texts(worst, answers_of(worst, t.generations), t.qa_rows).select(*WORST_COLUMNS)


def pair_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each baseline answer beside the tuned run's answer to the same case, with question and context."""
    t = Tables(spark, root)
    return pairs_of(C.chosen_answers(t.generations), t.runs, t.qa_rows)


def pairs_of(answers: DataFrame, runs: DataFrame, qa_rows: DataFrame) -> DataFrame:
    """Baseline and tuned answers side by side from a table of (run_id, row_id, answer): one row
    per tuned run and case of its baseline run."""
    sides = C.pair_sides(answers.select("run_id", "row_id", "answer"), runs)
    paired = (sides.groupBy("tuned_run_id", "row_id")
              .agg(C.has_side(False).alias("b"), C.side("answer", False).alias("baseline_answer"),
                   C.side("answer", True).alias("finetuned_answer"))
              .where(F.col("b")))
    qa = C.qa_by_row(qa_rows.select("row_id", "question", F.col("answer").alias("expected_answer"), "context"))
    return (paired.join(qa, "row_id", "left")
            .select("tuned_run_id", "row_id", "question", "expected_answer", "baseline_answer",
                    "finetuned_answer", F.coalesce("context", F.lit("")).alias("context")))


def _per_case_deltas(t: Tables) -> DataFrame:
    rc = C.relevancy_correctness(t.generations, t.metric_scores, with_answer=False)
    both = (C.pair_sides(rc, t.runs).groupBy("tuned_run_id", "row_id")
            .agg(C.has_side(True).alias("t"), C.has_side(False).alias("b"),
                 *[F.max(F.when(F.col("is_tuned") == tuned, F.col(m))).alias(f"{who}_{m}")
                   for m in ("relevancy", "correctness") for tuned, who in ((True, "tuned"), (False, "baseline"))])
            .where(F.col("t") & F.col("b")))
    return both.withColumn("correctness_delta", F.col("tuned_correctness") - F.col("baseline_correctness"))


def per_case_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Per tuned run and case shared with its baseline: both runs' scores and the correctness change."""
    return _per_case_deltas(Tables(spark, root)).select(
        "tuned_run_id", "row_id", "baseline_relevancy", "tuned_relevancy",
        "baseline_correctness", "tuned_correctness", "correctness_delta")


def regression_cases(spark: SparkSession, root: str) -> DataFrame:
    """Cases whose correctness fell in the tuned run, ranked by largest drop first."""
    d = _per_case_deltas(Tables(spark, root)).where(F.col("tuned_correctness") < F.col("baseline_correctness"))
    ranked = rank_within(d, ["tuned_run_id"], [F.col("correctness_delta"), F.col("row_id")], "rank", base=1)
    return ranked.select("tuned_run_id", F.col("rank").cast("int").alias("rank"), "row_id",
                         "baseline_correctness", "tuned_correctness", "correctness_delta")


def rubric_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Tuned runs whose correctness rubric differs from their baseline's."""
    t = Tables(spark, root)
    pairs = C.tuned_pairs(t.runs)
    hashes = t.runs.select("run_id", "rubric_hash")
    members = pairs.select("tuned_run_id", F.explode(F.array("tuned_run_id", "baseline_run_id")).alias("run_id"))
    used = (t.metric_scores.where((F.col("metric") == CORRECTNESS) & F.col("rubric_hash").isNotNull())
            .select("run_id", "rubric_hash").distinct())
    n_used = (members.join(used, "run_id").groupBy("tuned_run_id")
              .agg(F.count_distinct("rubric_hash").alias("n_score_rubrics")))
    out = (pairs.join(hashes.select(F.col("run_id").alias("tuned_run_id"), F.col("rubric_hash").alias("tuned_rubric")),
                      "tuned_run_id", "left")
           .join(hashes.select(F.col("run_id").alias("baseline_run_id"), F.col("rubric_hash").alias("baseline_rubric")),
                 "baseline_run_id", "left")
           .join(n_used, "tuned_run_id", "left")
           .withColumn("n_score_rubrics", F.coalesce("n_score_rubrics", F.lit(0)).cast("long")))
    mismatch = (~F.col("tuned_rubric").eqNullSafe(F.col("baseline_rubric"))) | (F.col("n_score_rubrics") > 1)
    return out.select(F.col("tuned_run_id").alias("run_id"), "baseline_run_id", "tuned_rubric",
                      "baseline_rubric", "n_score_rubrics", mismatch.alias("mismatch"))


def _both_sides(per_run: DataFrame, runs: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Values of a table with one row per run (and other ``keys``), as ``t_`` (tuned) and ``b_`` (baseline)
    columns of each comparison. The table is computed once for both sides."""
    pick = lambda value, of: F.max(F.when(of, F.col(value)))
    tuned = F.col("is_tuned")
    return (C.pair_sides(per_run, runs).groupBy("tuned_run_id", *keys)
            .agg(C.has_side(True).alias("has_tuned"), *(pick(v, tuned).alias(f"t_{v}") for v in values),
                 *(pick(v, ~tuned).alias(f"b_{v}") for v in values)))


def deltas(t: Tables) -> DataFrame:
    """Per tuned run and metric: baseline and tuned means and pass rates, and their changes."""
    summary = summarize(effective_scores(t.metric_scores), t.runs)
    sides = _both_sides(summary, t.runs, ["metric"], ["avg_score", "pass_rate"]).where("has_tuned")
    j = (sides.join(per_run_table(C.tuned_pairs(t.runs)), "tuned_run_id")
         .withColumnsRenamed({"t_avg_score": "tuned_avg", "t_pass_rate": "tuned_pass_rate",
                              "b_avg_score": "b_avg", "b_pass_rate": "b_pass"}))
    b_avg, b_pass = F.coalesce("b_avg", F.lit(0.0)), F.coalesce("b_pass", F.lit(0.0))
    diff = F.col("tuned_avg") - b_avg
    return j.select(
        "tuned_run_id", "baseline_run_id", "metric",
        b_avg.alias("baseline_avg"), "tuned_avg", b_pass.alias("baseline_pass_rate"), "tuned_pass_rate",
        round_half_up(diff, 4).alias("avg_change"),
        F.when(b_avg > 0, round_half_up(F.lit(100.0) * diff / b_avg, 2)).otherwise(F.lit(0.0))
        .alias("relative_change_percent"),
        round_half_up(F.col("tuned_pass_rate") - b_pass, 4).alias("pass_rate_change"),
        F.col("b_avg").isNull().alias("baseline_missing"))


def delta_report(spark: SparkSession, root: str) -> DataFrame:
    """Per tuned run and metric: baseline and tuned mean and pass rate, and their changes."""
    return deltas(Tables(spark, root))


def verdicts(t: Tables) -> DataFrame:
    """Each tuned run's change in mean correctness, and whether both runs have scores."""
    eff = effective_scores(t.metric_scores.where(F.col("metric") == CORRECTNESS))
    means = eff.groupBy("run_id").agg(F.avg("score").alias("mean"))
    pairs = C.tuned_pairs(t.runs)
    j = pairs.join(_both_sides(means, t.runs, [], ["mean"]), "tuned_run_id", "left")
    change = round_half_up(F.coalesce("t_mean", F.lit(0.0)) - F.coalesce("b_mean", F.lit(0.0)), 4)
    return j.select(F.col("tuned_run_id").alias("run_id"), "baseline_run_id",
                    change.alias("correctness_change"), verdict_label(change).alias("verdict"),
                    (change < 0).alias("regressed"), F.col("b_mean").isNull().alias("baseline_missing"),
                    (F.col("t_mean").isNotNull() & F.col("b_mean").isNotNull()).alias("both_scored"))


def verdict(spark: SparkSession, root: str) -> DataFrame:
    """Each tuned run's change in mean correctness, labelled significant, moderate or marginal."""
    return verdicts(Tables(spark, root)).drop("both_scored")


def judge_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per run and metric: how often a case was scored successfully more than once, and how far
    the repeated scores of one case spread (a measure of the judge's repeatability)."""
    ok = drop_copies(Tables(spark, root).metric_scores.where(F.col("score").isNotNull())
                     .select("run_id", "row_id", "metric", "attempt", "score"))
    per_key = ok.groupBy("run_id", "row_id", "metric").agg(
        F.count(F.lit(1)).alias("n_ok"), (F.max("score") - F.min("score")).alias("spread"))
    repeated = F.col("n_ok") > 1
    return per_key.groupBy("run_id", "metric").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count_if(repeated).alias("n_repeated"),
        F.count_if(repeated & (F.col("spread") > 0)).alias("n_disagreeing"),
        F.avg(F.when(repeated, F.col("spread"))).alias("mean_spread"),
        F.max(F.when(repeated, F.col("spread"))).alias("max_spread"))


WILSON_Z = 1.96  # two-sided 95% normal quantile


def pass_rate_intervals(spark: SparkSession, root: str, z: float = WILSON_Z) -> DataFrame:
    """Per run and metric: the pass rate with its Wilson score interval, so that changes measured
    on small evaluation samples are read with their uncertainty."""
    t = Tables(spark, root)
    s = summarize(effective_scores(t.metric_scores), t.runs)
    n, p, z2 = F.col("n").cast("double"), F.col("pass_rate"), F.lit(z * z)
    denom = F.lit(1.0) + z2 / n
    center = (p + z2 / (F.lit(2.0) * n)) / denom
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + z2 / (F.lit(4.0) * n * n)) / denom
    return s.select("run_id", "metric", "n", "pass_rate", (center - half).alias("pass_rate_low"),
                    (center + half).alias("pass_rate_high"))


def score_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per baseline run: mean correctness and its change from the previous baseline run of the
    same dataset, judge, model and rubric (by start time), to tell judge or data drift from other effects."""
    t = Tables(spark, root)
    eff = effective_scores(t.metric_scores.where(F.col("metric") == CORRECTNESS))
    means = eff.groupBy("run_id").agg(F.avg("score").alias("correctness_avg"), F.count(F.lit(1)).alias("n"))
    runs = t.runs.where(F.col("kind") == "baseline").select("run_id", "dataset", "judge", "model", "rubric_hash", "started_at")
    # One row per baseline run: the window holds runs with equal settings, bounded by the runs table.
    w = Window.partitionBy("dataset", "judge", "model", "rubric_hash").orderBy("started_at", "run_id")
    per_run = runs.join(means, "run_id")
    return per_run.select(
        "dataset", "judge", "run_id", "started_at", "n", "correctness_avg",
        F.lag("run_id").over(w).alias("previous_run_id"), F.lag("correctness_avg").over(w).alias("previous_avg"),
        round_half_up(F.col("correctness_avg") - F.lag("correctness_avg").over(w), 4).alias("change"))
