"""Evaluation stages: judge answers, resume interrupted scoring, evaluate runs from recorded answers and replies.

Judging calls the judge from inside tasks (see ``operators.model_calls``). Each task's calls are
saved when it ends, and a request that is in the log is never sent again. By default a deterministic
stand-in judges; pass a client of your own (see ``backends.judge``) to evaluate a model.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneval.backends.judge import JudgeSpec, WordShareJudge, identity
from tuneval.functions import judge as J
from tuneval.functions.text import non_empty
from tuneval.operators import cases as C
from tuneval.operators.calls import CALL_KEY, with_reply_status
from tuneval.operators.datasets import GOLDEN, context_coverage, run_metrics
from tuneval.operators.metrics import askable, metric_requests, scores_from_attempts
from tuneval.operators.model_calls import call_judge as send_requests
from tuneval.operators.scores import CONTEXTUAL_RELEVANCY, CORRECTNESS, FAITHFULNESS, RELEVANCY, SCORE_KEY, effective_scores, summarize
from tuneval.operators.joins import per_run_table
from tuneval.operators.ranking import rank_within
from tuneval.plans.checkpoints import append_progress, land_lines, pending, progress_lines
from tuneval.plans.recorded import scores_from_replies
from tuneval.plans.reports import judge_inputs
from tuneval.plans.storage import answer_records, summary_documents, write_answer_records, write_summary_documents
from tuneval.session import fresh_dir, work_dir
from tuneval.sources.sinks import append_new, existing_table, save_finished
from tuneval.sources.tables import JUDGE_CALLS, Tables

STAND_IN_JUDGE = JudgeSpec()
REPLAY_JUDGE = JudgeSpec(kind="replay", name="replay")


# ---------------------------------------------------------------- judging

def _log_rows(spark: SparkSession, log: str, requests: DataFrame) -> DataFrame | None:
    """The logged attempts of ``requests``, one row each, or None when nothing has been logged yet."""
    logged = existing_table(spark, log, spark.createDataFrame([], JUDGE_CALLS))
    if logged is None:
        return None
    others = [c for c in logged.columns if c not in CALL_KEY]
    first = F.min(F.struct("ts", *(c for c in others if c != "ts"))).alias("first")
    return (logged.join(requests.select("request_id"), "request_id", "left_semi").groupBy(*CALL_KEY).agg(first)
            .select(*(c if c in CALL_KEY else F.col(f"first.{c}").alias(c) for c in logged.columns)))


def judge_rounds(requests: DataFrame, judge, log: str, retries: int = J.DEFAULT_RETRIES, **budget) -> DataFrame:
    """Send requests; resubmit those whose reply failed validation, in further rounds, until the
    reply is valid or ``retries`` attempts are used.

    Calls are saved at ``log`` each time a task ends. Requests that are finished there are not sent again, so
    after a stop only the calls of the tasks that were running are repeated. Returns the requests' attempts.
    """
    spark = requests.sparkSession
    # Requests are joined from many tables and used in each round, so they are written once.
    path = fresh_dir(spark, "judge_requests")
    requests.drop("first_attempt").write.parquet(path)
    base = spark.read.parquet(path)
    todo = base.withColumn("first_attempt", F.lit(1))
    for _ in range(retries):
        logged = _log_rows(spark, log, base)
        if logged is not None:
            last = (with_reply_status(logged).groupBy("request_id")
                    .agg(F.max(F.struct("attempt", "status")).alias("l")))
            again = last.where((F.col("l.status") == "invalid") & (F.col("l.attempt") < retries)).select(
                "request_id", (F.col("l.attempt") + 1).alias("first_attempt"))
            fresh = base.join(last.select("request_id"), "request_id", "left_anti").withColumn("first_attempt", F.lit(1))
            todo = base.join(again, "request_id").unionByName(fresh)
        if todo.isEmpty():
            break
        save_finished(send_requests(todo, judge, retries=retries, **budget), log)
    logged = _log_rows(spark, log, base)
    return logged if logged is not None else spark.createDataFrame([], JUDGE_CALLS)


def score_requests(spark: SparkSession, requests: DataFrame, metric_defs: DataFrame, spec: JudgeSpec,
                   log: str) -> DataFrame:
    """metric_scores rows for requests: judged where askable, an error row where not."""
    attempts = judge_rounds(requests.where(askable(requests)), spec, log)
    return scores_from_attempts(requests, attempts, metric_defs)


def score_generations(spark: SparkSession, root: str, generations: DataFrame, spec: JudgeSpec, log: str,
                      metrics: tuple[str, ...] | None = None, runs: DataFrame | None = None) -> DataFrame:
    """metric_scores rows for the cases of ``generations``: every active metric (or ``metrics``),
    judged with ``spec``; every judge attempt is logged once at ``log``."""
    t = Tables(spark, root)
    runs = t.runs if runs is None else runs
    cases = judge_inputs(generations, t.qa_rows, runs)
    active = run_metrics(runs, t.qa_rows, t.metric_defs).join(
        t.metric_defs.select("metric", "reply_schema", "rubric"), "metric")
    if metrics:
        active = active.where(F.col("metric").isin(*metrics))
    requests = metric_requests(cases, active, spec)
    return score_requests(spark, requests, t.metric_defs, spec, log)


def _score_runs(spark: SparkSession, root: str, metrics: tuple[str, ...] | None, spec: JudgeSpec,
                generations: DataFrame | None = None, name: str = "score_cases",
                runs: DataFrame | None = None) -> DataFrame:
    gens = generations if generations is not None else Tables(spark, root).generations
    scores = score_generations(spark, root, gens, spec, f"{work_dir(spark, name, root)}/calls", metrics, runs)
    out = fresh_dir(spark, f"{name}_scores")
    scores.write.parquet(out)
    return spark.read.schema(scores.schema).parquet(out)


def judge_answers(spark: SparkSession, answers: DataFrame, judge, log: str, scale: float = 10.0, **budget) -> DataFrame:
    """Score answers against expected ones with the caller's ``judge``; its replies are saved at ``log`` while it works.

    ``answers`` has one row per ``run_id`` and ``row_id`` with the texts ``answer`` and ``expected``. The judge replies
    ``{"score": n, "reason": text}`` with n from 0 to ``scale``. Returns ``score`` (from 0 to 1) and ``failed`` for each of them: an
    answer fails if the judge raises an error or never gives a valid reply. An answer that has changed since, or another
    judge, is judged anew; nothing else is judged twice.
    """
    prompt = F.concat_ws("\n", F.lit(f"Score the answer from 0 to {scale:g} by the expected answer."), F.concat(F.lit("Answer: "), "answer"),
                         F.concat(F.lit("Expected answer: "), "expected"), F.lit('Reply as {"score": <number>, "reason": <text>}.'))
    key = F.md5(F.concat_ws("|", "run_id", F.col("row_id").cast("string"), F.lit(identity(judge)), F.md5("answer"), F.md5("expected")))
    requests = answers.select(
        key.alias("request_id"), "run_id", "row_id", F.lit(CORRECTNESS).alias("metric"), F.lit("score").alias("purpose"),
        F.lit(judge.name).alias("judge"), prompt.alias("prompt"), F.length(prompt).alias("prompt_chars"), F.lit(64).alias("max_tokens"),
        F.lit("score").alias("schema_name"), "answer", "expected")
    replies = with_reply_status(judge_rounds(requests, judge, log, **budget))
    best = replies.groupBy("run_id", "row_id").agg(
        F.max(F.when(F.col("status") == "valid", F.struct("attempt", F.col("check.score").alias("score")))).alias("best"))
    return (answers.select("run_id", "row_id").join(best, ["run_id", "row_id"], "left")
            .select("run_id", "row_id", (F.col("best.score") / scale).alias("score"), F.col("best").isNull().alias("failed")))


def score_with_own_judge(spark: SparkSession, root: str, judge=WordShareJudge(), log: str | None = None,
                         rpm: float = math.inf, tpm: float = math.inf, chunk: int = 200) -> DataFrame:
    """Score every run's answers with the caller's judge client, within its limits of calls and tokens a minute.

    After a stop, start it again with the same ``log`` (by default one for each ``root``): it goes on where it was,
    but for the ``chunk`` calls of each task that was running.
    """
    t = Tables(spark, root)
    expected = C.qa_by_row(t.qa_rows.select("row_id", F.col("answer").alias("expected")))
    answers = (C.chosen_answers(t.generations).join(expected, "row_id", "left")
               .select("run_id", "row_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("answer", "expected"))))
    scores = judge_answers(spark, answers, judge, log or work_dir(spark, "own_judge_calls", root), rpm=rpm, tpm=tpm, chunk=chunk)
    out = fresh_dir(spark, "own_judge_scores")
    scores.write.parquet(out)
    return spark.read.schema(scores.schema).parquet(out)


def score_cases(spark: SparkSession, root: str, spec: JudgeSpec = STAND_IN_JUDGE) -> DataFrame:
    """Every active metric on every case of every run; a failing metric loses only its own score."""
    return _score_runs(spark, root, None, spec)


def _one_metric(spark: SparkSession, root: str, metric: str, spec: JudgeSpec, **tables: DataFrame) -> DataFrame:
    return _score_runs(spark, root, (metric,), spec, name=f"metric_{metric}", **tables).select(
        "run_id", "row_id", "score", "error", (F.col("score") >= F.lit(0.7)).alias("passed"))


def answer_relevancy(spark: SparkSession, root: str, spec: JudgeSpec = STAND_IN_JUDGE) -> DataFrame:
    """Share of each answer's statements the judge finds relevant to the question; passes at 0.7."""
    return _one_metric(spark, root, RELEVANCY, spec)


def correctness_geval(spark: SparkSession, root: str, spec: JudgeSpec = STAND_IN_JUDGE) -> DataFrame:
    """Rubric score of each answer against the expected answer, rescaled to [0, 1]; passes at 0.7."""
    return _one_metric(spark, root, CORRECTNESS, spec)


def faithfulness(spark: SparkSession, root: str, spec: JudgeSpec = STAND_IN_JUDGE) -> DataFrame:
    """Share of each answer's claims supported by the context, for the runs on data with context."""
    t = Tables(spark, root)
    return _one_metric(spark, root, FAITHFULNESS, spec, generations=t.context_generations, runs=t.context_runs)


def contextual_relevancy(spark: SparkSession, root: str, spec: JudgeSpec = STAND_IN_JUDGE) -> DataFrame:
    """Share of each golden row's context statements that are relevant to its question.

    It judges the data, not a run's answers; datasets with too little context are left out.
    """
    t = Tables(spark, root)
    covered = context_coverage(t.qa_rows).where("has_context").select("dataset")
    golden = C.qa_by_row(t.qa_rows.where(F.col("split") == GOLDEN).select("row_id", "dataset", "question", "answer", "context"))
    cases = (golden.where(non_empty("context")).join(per_run_table(covered), "dataset", "left_semi")
             .select(F.col("dataset").alias("run_id"), "row_id", F.coalesce("question", F.lit("")).alias("input"),
                     F.lit("").alias("actual_output"), F.coalesce("answer", F.lit("")).alias("expected_output"),
                     F.array("context").alias("retrieval_context")))
    metric = t.metric_defs.where(F.col("metric") == CONTEXTUAL_RELEVANCY).select("metric", "reply_schema", "rubric").limit(1)
    active = covered.select(F.col("dataset").alias("run_id")).crossJoin(F.broadcast(metric))
    scores = score_requests(spark, metric_requests(cases, active, spec), t.metric_defs, spec,
                            work_dir(spark, "contextual_relevancy_calls", root))
    out = fresh_dir(spark, "contextual_relevancy")
    scores.write.parquet(out)
    return spark.read.schema(scores.schema).parquet(out).select(
        F.col("run_id").alias("dataset"), "row_id", "score", "error", (F.col("score") >= F.lit(0.7)).alias("passed"))


def replay_requests(judge_calls: DataFrame) -> DataFrame:
    """One request per logged request_id, carrying its recorded attempts for the replay judge."""
    first = F.min(F.struct("attempt", "run_id", "row_id", "metric", "purpose", "judge", "prompt_chars",
                           "max_tokens", "schema_name")).alias("f")
    replay = F.collect_list(F.struct("attempt", "reply", "error", "tokens")).alias("replay")
    req = judge_calls.groupBy("request_id").agg(first, replay)
    return req.select("request_id", *[F.col(f"f.{c}").alias(c) for c in
                                      ("run_id", "row_id", "metric", "purpose", "judge", "prompt_chars",
                                       "max_tokens", "schema_name")],
                      F.lit(None).cast("string").alias("prompt"), F.lit(1).alias("first_attempt"), "replay")


# ---------------------------------------------------------------- stages

def resume_scoring(spark: SparkSession, root: str, spec: JudgeSpec = STAND_IN_JUDGE) -> DataFrame:
    """Restart scoring from the checkpoint: score only cases it lacks, append their progress lines
    after the run's last line, and land the latest score of every case and metric.

    Lines that earlier restarts appended count as recorded, so it may be stopped and restarted at
    any point, also with new cases in between.
    """
    t = Tables(spark, root)
    out = work_dir(spark, "resume_scoring", root)
    given = t.checkpoint_lines.select("run_id", "line_no", "line")
    shape = spark.createDataFrame([], "run_id string, row_id long, line_no long, line string")

    def recorded() -> DataFrame:
        added = existing_table(spark, f"{out}/added", shape)
        return given if added is None else given.unionByName(added.drop("row_id"))

    lines = recorded()
    gens = t.generations.join(pending(t.generations, lines), ["run_id", "row_id"], "left_semi")
    fresh = _score_runs(spark, root, None, spec, generations=gens, name="resume_scoring_scores")
    last = lines.groupBy("run_id").agg(F.max("line_no").alias("last"))
    new_lines = rank_within(progress_lines(gens, fresh, t.qa_rows), ["run_id"], [F.col("row_id")], "n", base=1)
    numbered = (new_lines.join(per_run_table(last), "run_id", "left")
                .select("run_id", "row_id", (F.coalesce("last", F.lit(0)) + F.col("n")).cast("long").alias("line_no"), "line"))
    append_new(numbered, f"{out}/added", ["run_id", "row_id"])
    return land_lines(recorded(), f"{out}/landed")


def recorded_scores(t: Tables, runs: DataFrame) -> DataFrame:
    """metric_scores rows of the given runs from their judges' recorded replies."""
    calls = t.judge_calls.join(per_run_table(runs.select("run_id")), "run_id", "left_semi")
    scores = scores_from_replies(calls, t.metric_defs)
    return scores.select(*SCORE_KEY, "score", F.when(F.col("score").isNull(), F.col("status")).alias("error"), F.lit(1).alias("attempt"),
                         F.lit(None).cast("timestamp").alias("scored_at"), F.lit(None).cast("string").alias("rubric_hash"))


def evaluate_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Stage one for every baseline run, from the answers and judge replies recorded for its cases.

    Writes its answers, progress lines and summary report; returns the run's mean, pass rate and count per metric.
    """
    t = Tables(spark, root)
    runs = t.runs.where(F.col("kind") == "baseline")
    answers = t.generations.join(per_run_table(runs.select("run_id")), "run_id", "left_semi")
    out = fresh_dir(spark, "evaluate_baseline")
    scores = recorded_scores(t, runs)
    scores.write.parquet(f"{out}/scores")
    scores = spark.read.schema(scores.schema).parquet(f"{out}/scores")
    write_answer_records(answer_records(answers, t.qa_rows), f"{out}/answers")
    append_progress(progress_lines(answers, scores, t.qa_rows), f"{out}/checkpoint")
    write_summary_documents(summary_documents(runs, answers, scores, t.qa_rows), f"{out}/reports")
    return summarize(effective_scores(scores), runs).select("run_id", "metric", "avg_score", "pass_rate", "n")


def evaluate_tuned(spark: SparkSession, root: str) -> DataFrame:
    """Stage three for every tuned run with a baseline: the recorded answers to the baseline's cases beside the
    baseline's own, with relevancy and correctness from the judge's recorded replies (0 where there is none)."""
    t = Tables(spark, root)
    pairs = C.tuned_pairs(t.runs)
    tuned = pairs.select(F.col("tuned_run_id").alias("run_id"))
    answers = t.generations.join(per_run_table(tuned), "run_id", "left_semi")
    rc = C.relevancy_correctness(answers, recorded_scores(t, tuned), with_answer=True)
    base = C.chosen_answers(t.generations).select(F.col("run_id").alias("baseline_run_id"), "row_id",
                                                   F.col("answer").alias("baseline_answer"))
    qa = C.qa_by_row(t.qa_rows.select("row_id", "question", F.col("answer").alias("expected_answer")))
    return (rc.join(per_run_table(pairs.withColumnRenamed("tuned_run_id", "run_id")), "run_id")
            .join(base, ["baseline_run_id", "row_id"]).join(qa, "row_id", "left")
            .select("run_id", "row_id", "question", "expected_answer", "baseline_answer",
                    F.col("answer").alias("finetuned_answer"), "relevancy", "correctness"))
