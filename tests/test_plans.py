"""Physical plans: native jobs stay in the JVM, scans read only needed columns, shuffles are few."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tests.test_judging_flow import _eval_tables
from tuneval.backends.judge import JudgeSpec
from tuneval.operators.calls import distinct_attempts
from tuneval.plans import evaluation, intake, judging, reports, sft
from tuneval.sources.tables import read_table

PYTHON_STAGES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("job", [
    reports.metric_summary, reports.delta_report, reports.verdict, reports.triage, reports.best_cases,
    reports.worst_cases, reports.pair_runs, reports.regression_cases, reports.per_case_scores,
    reports.missing_scores, reports.assign_index, intake.split_counts, intake.sample_eval, intake.shuffle_train,
    intake.strip_text, intake.coerce_text, sft.to_messages, sft.render_chat, sft.build_prompts,
    sft.validation_loss, sft.best_checkpoint, sft.training_plan, judging.extract_json, judging.classify_errors,
    judging.rolling_usage, judging.retry_outcomes, judging.judge_usage_by_run, judging.build_judge_requests,
])
def test_native_jobs_have_no_python_stage(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(stage in text for stage in PYTHON_STAGES), job.__name__


def test_projection_reaches_the_scan(spark, sf001):
    text = plan_text(judging.classify_errors(spark, sf001))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("reply" not in s and "prompt_chars" not in s for s in schemas)


def test_budget_audit_shuffles_once(spark, sf001):
    text = plan_text(judging.rolling_usage(spark, sf001), "simple")
    assert text.count("Exchange") == 1


def test_cross_joins_only_on_one_row_lookups(spark, sf001):
    for job in (reports.missing_scores, reports.expand_metrics, sft.render_chat, judging.judge_reply_scores):
        text = plan_text(job(spark, sf001), "simple")
        assert "CartesianProduct" not in text


def test_one_judge_call_per_request_when_nothing_fails(spark, tmp_path):
    root = _eval_tables(spark, tmp_path)
    scores = evaluation.score_cases(spark, root, JudgeSpec())
    judged = scores.where(F.col("error").isNull()).count()
    log = f"{tmp_path}/log"
    gens = read_table(spark, root, "generations")
    evaluation.score_generations(spark, root, gens, JudgeSpec(), log).count()
    attempts = distinct_attempts(spark.read.parquet(log))
    assert attempts.count() == judged
    assert attempts.where(F.col("attempt") > 1).count() == 0
