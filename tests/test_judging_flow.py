"""The judge client, scoring isolation and resumed scoring, with deterministic stand-in backends."""

import pytest
from pyspark.sql import functions as F

from tests.tables import T0, call, gen, qa, run, write_tables
from tuneval.backends.judge import Throttle, VirtualClock
from tuneval.operators.model_calls import call_judge as send
from tuneval.plans import evaluation
from tuneval.plans.evaluation import REPLAY_JUDGE, replay_requests
from tuneval.sources.tables import SCHEMAS, read_table

METRIC_DEFS = [
    {"metric": "AnswerRelevancyMetric", "needs_context": False, "rubric": None, "reply_schema": "verdicts",
     "threshold": 0.7, "score_scale": 1.0},
    {"metric": "Correctness", "needs_context": False, "rubric": "Score the answer.", "reply_schema": "score",
     "threshold": 0.7, "score_scale": 10.0},
]
TEMPLATES = [{"template": "pipe_turn", "bos": "<bos>", "turn_open": "<|turn>", "turn_close": "<turn|>\n",
              "user_role": "user", "model_role": "model"}]


def test_throttle_keeps_every_window_within_budget():
    clock = VirtualClock(T0)
    th = Throttle(rpm=3, tpm=1000, clock=clock)
    starts = []
    for _ in range(20):
        th.wait_for(300)
        starts.append(clock.now())
        th.record(clock.now(), 300)
    for s in starts:
        window = [x for x in starts if s - 60 < x <= s]
        assert len(window) <= 3 and 300 * len(window) <= 1000


def test_rate_limits_until_terminal(spark, tmp_path):
    # Made-up call log: a request rate-limited five times in a row.
    logged = [call("q", a, a * 30, reply=None, error="RateLimitError: 429", tokens=None) for a in range(1, 6)]
    root = write_tables(spark, tmp_path, judge_calls=logged)
    out = send(replay_requests(read_table(spark, root, "judge_calls")), REPLAY_JUDGE).orderBy("attempt").collect()
    assert [r["attempt"] for r in out] == [1, 2, 3, 4, 5]
    assert all(r["error"] for r in out)
    gaps = [(b["ts"] - a["ts"]).total_seconds() for a, b in zip(out, out[1:])]
    assert all(g >= 20 for g in gaps)


def test_replay_reproduces_logged_attempts(spark, sf001):
    logged = read_table(spark, sf001, "judge_calls").dropDuplicates(["request_id", "attempt"])
    done = (logged.groupBy("request_id")
            .agg(F.max(F.col("error").isNull()).alias("ok"), F.max("attempt").alias("last"))
            .where(F.col("ok") | (F.col("last") == 5)).select("request_id"))
    replayed = send(replay_requests(logged), REPLAY_JUDGE)
    key = ["request_id", "attempt", "reply", "error"]
    a = replayed.join(done, "request_id", "left_semi").select(*key)
    b = logged.join(done, "request_id", "left_semi").select(*key)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def _eval_tables(spark, path, with_lines=None, changed=None):
    # Made-up evaluation: two runs over six cases; case 3 has an empty answer.
    answers = {0: "Check the brake caliper first. Replace pads in pairs.", 1: "Measure the battery voltage.",
               2: "Inspect the fuel pump relay.", 3: "", 4: "Replace the thermostat.", 5: "Bleed the brakes."}
    given = {**answers, **(changed or {})}
    return write_tables(
        spark, path, runs=[run("b", "baseline", dataset="ds"), run("t", "tuned", "b", dataset="ds")],
        metric_defs=METRIC_DEFS, chat_templates=TEMPLATES,
        qa_rows=[qa(i, question=f"Why does my car fail check {i}?", answer=answers[(i + 1) % 6]) for i in range(6)],
        generations=[gen(r, i, given[i]) for r in ("b", "t") for i in range(6)],
        checkpoint_lines=with_lines or [])


def test_failing_metric_loses_only_its_score(spark, tmp_path):
    root = _eval_tables(spark, tmp_path)
    scores = {(r["run_id"], r["row_id"], r["metric"]): r for r in evaluation.score_cases(spark, root).collect()}
    empty_rel, empty_cor = scores[("b", 3, "AnswerRelevancyMetric")], scores[("b", 3, "Correctness")]
    assert empty_rel["score"] is None and "no statements" in empty_rel["error"]
    assert empty_cor["score"] is not None and empty_cor["error"] is None
    assert len(scores) == 2 * 6 * 2


def test_oversized_answer_loses_only_its_scores(spark, tmp_path):
    root = _eval_tables(spark, tmp_path, changed={2: "brake " * 100_000})
    scores = {(r["row_id"], r["metric"]): r for r in evaluation.score_cases(spark, root).collect() if r["run_id"] == "b"}
    assert "exceed the budget" in scores[(2, "Correctness")]["error"]
    assert all(scores[(i, "Correctness")]["score"] is not None for i in (0, 1, 4, 5))


def test_new_answers_get_new_requests(spark, tmp_path):
    first = evaluation.score_cases(spark, _eval_tables(spark, tmp_path)).where("metric = 'Correctness'").collect()
    root = _eval_tables(spark, tmp_path, changed={i: "No idea whatsoever." for i in range(6)})
    again = evaluation.score_cases(spark, root).where("metric = 'Correctness'").collect()
    assert sum(r["score"] for r in again) < sum(r["score"] for r in first)


def test_cases_added_between_restarts_are_scored(spark, tmp_path):
    root = _eval_tables(spark, tmp_path)
    every = read_table(spark, root, "generations").collect()
    generations = lambda n: spark.createDataFrame([r for r in every if r["row_id"] < n], SCHEMAS["generations"])
    for n in (3, 6, 6):
        generations(n).write.mode("overwrite").parquet(f"{root}/generations.parquet")
        rows = evaluation.resume_scoring(spark, root).where("metric = 'Correctness'").collect()
        assert sorted((r["run_id"], r["row_id"]) for r in rows) == [(r, i) for r in ("b", "t") for i in range(n)]
