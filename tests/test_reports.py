"""Report jobs on small made-up tables: boundaries, ties, missing scores and verdicts."""

import pytest

from tests.tables import gen, qa, run, score, write_tables
from tuneval.plans import reports, sft

R, C = "AnswerRelevancyMetric", "Correctness"


@pytest.fixture()
def root(spark, tmp_path):
    def make(**tables):
        return write_tables(spark, tmp_path, **tables)
    return make


def test_metric_summary_leaves_failures_out(spark, root):
    r = root(runs=[run("b", "baseline")], generations=[gen("b", i) for i in range(4)],
             metric_scores=[score("b", 0, C, 0.7), score("b", 1, C, 0.69), score("b", 2, C, 1.0),
                            score("b", 3, C, None, error="TimeoutError"),
                            score("b", 2, C, 1.0)])  # an exact repeat
    row = reports.metric_summary(spark, r).first()
    assert (round(row["avg_score"], 4), round(row["pass_rate"], 4), row["n"]) == (0.7967, 0.6667, 3)


def test_effective_score_is_highest_successful_attempt(spark, root):
    r = root(runs=[run("b", "baseline")], generations=[gen("b", 1)],
             metric_scores=[score("b", 1, C, 0.2, attempt=1), score("b", 1, C, 0.9, attempt=2),
                            score("b", 1, C, None, attempt=3, error="429")])
    assert reports.metric_summary(spark, r).first()["avg_score"] == pytest.approx(0.9)
    merged = reports.merge_scores(spark, r).first()
    assert (merged["attempt"], merged["score"]) == (2, 0.9)


def test_run_summary_counts_cases_whose_every_score_failed(spark, root):
    r = root(runs=[run("b", "baseline")], generations=[gen("b", 1), gen("b", 2)],
             metric_scores=[score("b", 1, R, 0.5), score("b", 1, C, None, error="x"),
                            score("b", 2, R, None, error="x"), score("b", 2, C, None, error="x")])
    assert reports.run_summary(spark, r).first()["n_failed"] == 1


def test_attach_scores_fills_missing_per_case(spark, root):
    r = root(runs=[run("t", "tuned", "b")], generations=[gen("t", i) for i in range(3)],
             metric_scores=[score("t", 0, C, 0.4), score("t", 2, C, 0.8)])
    got = {x["row_id"]: (x["correctness"], x["correctness_missing"]) for x in reports.attach_scores(spark, r).collect()}
    assert got == {0: (0.4, False), 1: (0.0, True), 2: (0.8, False)}


def test_triage_boundaries_are_inclusive(spark, root):
    pairs = {0: (0.7, 0.7), 1: (0.7, 0.69), 2: (0.69, 1.0)}
    rows = [s for i, (rv, cv) in pairs.items() for s in (score("t", i, R, rv), score("t", i, C, cv))]
    r = root(runs=[run("t", "tuned", "b")], generations=[gen("t", i) for i in pairs], metric_scores=rows)
    got = {x["row_id"]: x["cluster"] for x in reports.triage(spark, r).collect()}
    assert got == {0: "A", 1: "B", 2: "C"}
    counts = reports.triage_counts(spark, r).first()
    assert (counts["n_a"], counts["n_b"], counts["n_c"], counts["n_total"]) == (1, 1, 1, 3)


def test_best_and_worst_order_and_ties(spark, root):
    cs = [0.6, 0.9, 0.59, 0.9]
    r = root(runs=[run("t", "tuned", "b"), run("b", "baseline")],
             generations=[gen("t", i) for i in range(4)] + [gen("b", i) for i in range(4)],
             metric_scores=[score("t", i, C, c) for i, c in enumerate(cs)],
             qa_rows=[qa(i) for i in range(4)])
    best = sorted(reports.best_cases(spark, r).collect(), key=lambda x: x["rank"])
    assert [x["row_id"] for x in best] == [1, 3, 0] and best[0]["n_passing"] == 3
    worst = sorted(reports.worst_cases(spark, r).collect(), key=lambda x: x["rank"])
    assert [x["row_id"] for x in worst] == [2, 0, 1, 3] and worst[0]["n_cases"] == 4


@pytest.mark.parametrize("base,tuned,label", [
    (0.55, 0.70, "SIGNIFICANT IMPROVEMENT"), (0.50, 0.55, "MODERATE IMPROVEMENT"), (0.70, 0.40, "MARGINAL / FLAT")])
def test_verdict(spark, root, base, tuned, label):
    r = root(runs=[run("t", "tuned", "b"), run("b", "baseline")], generations=[gen("t", 1), gen("b", 1)],
             metric_scores=[score("b", 1, C, base), score("t", 1, C, tuned)])
    v = reports.verdict(spark, r).first()
    assert v["verdict"] == label and v["regressed"] == (tuned < base)


def test_delta_with_missing_baseline(spark, root):
    r = root(runs=[run("t", "tuned", "b"), run("b", "baseline")], generations=[gen("t", 1)],
             metric_scores=[score("t", 1, C, 0.4)])
    d = reports.delta_report(spark, r).first()
    assert (d["avg_change"], d["relative_change_percent"], d["baseline_missing"]) == (0.4, 0.0, True)


def test_training_plan_example(spark, root):
    r = root(qa_rows=[qa(i, split="train") for i in range(250)] + [qa(999, question="  ", split="train")])
    p = sft.training_plan(spark, r).first()
    assert (p["n_rows"], p["total_steps"], p["warmup_steps"]) == (250, 16, 1)


def test_chosen_answer_prefers_latest_success(spark, root):
    r = root(runs=[run("b", "baseline")],
             generations=[gen("b", 1, "old", t=0), gen("b", 1, None, t=9, error="CUDA out of memory"),
                          gen("b", 1, "new", t=5), gen("b", 2, None, t=1, error="e1"), gen("b", 2, None, t=3, error="e2")])
    got = {x["row_id"]: (x["generated_answer"], x["error"], x["n_attempts"])
           for x in reports.latest_generations(spark, r).collect()}
    assert got == {1: ("new", None, 3), 2: (None, "e2", 2)}
