"""Scores from recorded replies, prompt formats, fine-tuning outcomes and raw records, on made-up rows."""

import json

from tests.tables import call, gen, qa, run, score, write_tables
from tuneval.plans import compare, evaluation, intake, recorded, sft

METRICS = [{"metric": name, "needs_context": context, "reply_schema": schema, "threshold": 0.7, "score_scale": scale}
           for name, context, schema, scale in (("Correctness", False, "score", 10.0), ("AnswerRelevancyMetric", False, "verdicts", None),
                                                ("ContextualRelevancyMetric", True, "verdicts", None), ("FaithfulnessMetric", True, "verdicts", None))]
TEMPLATE = {"template": "pipe_turn", "bos": "<b>", "turn_open": "<|turn>", "turn_close": "<end>\n", "user_role": "user", "model_role": "model"}


def said(*words):
    return json.dumps({"verdicts": [{"verdict": w} for w in words]})


def rubric(value):
    return json.dumps({"score": value, "reason": "because"})


def test_latest_valid_reply_gives_the_score(spark, tmp_path):
    verdicts = {"metric": "AnswerRelevancyMetric", "schema": "verdicts"}
    root = write_tables(spark, tmp_path, metric_defs=METRICS, judge_calls=[
        call("a", 1, 0, reply=said("yes", "idk", "no", "yes"), **verdicts),
        call("a", 1, 0, reply=said("yes", "idk", "no", "yes"), **verdicts),
        call("a", 2, 9, reply='{"verdicts": [', **verdicts),
        call("b", 1, 0, row_id=2, reply=said(), **verdicts),
        call("c", 1, 0, row_id=3, reply=None, error="timeout", **verdicts),
        call("e", 1, 0, row_id=4, metric="Unknown", reply=rubric(5)),
    ], context_calls=[call("d", 1, 1, reply=rubric(4)), call("d", 2, 2, reply=rubric(8))])
    got = {(r.row_id, r.metric): (r.score, r.request_id, r.status) for r in recorded.rebuild_scores(spark, root).collect()}
    assert got == {(1, "AnswerRelevancyMetric"): (0.5, "a", "scored"), (2, "AnswerRelevancyMetric"): (None, "b", "empty"),
                   (3, "AnswerRelevancyMetric"): (None, None, "no_valid_reply"), (1, "Correctness"): (0.8, "d", "scored")}


def test_context_runs_are_compared_with_their_baseline(spark, tmp_path):
    root = write_tables(
        spark, tmp_path, metric_defs=METRICS[:2], context_runs=[run("b", "baseline"), run("t", baseline="b", threshold=None)],
        context_generations=[gen("b", 1), gen("t", 1), gen("t", 1, t=5), gen("t", 2, None, error="x")],
        context_calls=[call("1", 1, 0, run_id="b", reply=rubric(5)), call("2", 1, 0, run_id="t", reply=rubric(7)),
                       call("3", 1, 0, run_id="t", row_id=9, reply=rubric(0))])
    got = {(r.run_id, r.metric): tuple(r)[2:] for r in recorded.evaluate_context_runs(spark, root).collect()}
    assert got == {("b", "Correctness"): (1, 1, 0.5, 0.0, None), ("t", "Correctness"): (2, 1, 0.7, 1.0, 0.2),
                   ("b", "AnswerRelevancyMetric"): (1, 0, None, None, None), ("t", "AnswerRelevancyMetric"): (2, 0, None, None, None)}


def test_claims_get_the_verdict_at_their_place(spark, tmp_path):
    claims = {**call("a", 1, 0, metric="FaithfulnessMetric", schema="statements",
                     reply=json.dumps({"statements": [" same", " same", "ünï"]})), "purpose": "claims"}
    root = write_tables(spark, tmp_path, context_calls=[claims, call("b", 1, 1, metric="FaithfulnessMetric", schema="verdicts", reply=said("no", "yes"))])
    got = sorted(tuple(r)[2:] for r in recorded.claim_verdicts(spark, root).collect())
    assert got == [(1, " same", "no"), (2, " same", "yes"), (3, "ünï", None)]


def test_prompts_must_follow_a_template_to_the_letter(spark, tmp_path):
    tables = {"qa_rows": [qa(1, " why? ")], "chat_templates": [TEMPLATE]}
    prompt = sft.build_prompts(spark, write_tables(spark, tmp_path / "first", **tables)).first().prompt
    prompts = [{**gen("r", row), "prompt": p} for row, p in ((1, prompt), (1, prompt + " "), (2, prompt), (1, None))]
    root = write_tables(spark, tmp_path / "second", context_generations=prompts, **tables)
    got = {(r.row_id, r.prompt): (r.template, r.matches) for r in sft.check_prompt_format(spark, root).collect()}
    assert got == {(1, prompt): ("pipe_turn", True), (1, prompt + " "): (None, False), (2, prompt): (None, False), (1, None): (None, False)}


def test_finetuning_outcomes(spark, tmp_path):
    loss = lambda step, value: {"run_id": "s", "step": step, "row_id": 1, "loss": [value, 9.0], "mask": [True, False]}
    tuned = [{**run(name, baseline="b"), "sft_run_id": "s"} for name in ("t1", "t2", "t3")]
    root = write_tables(
        spark, tmp_path, runs=[run("s", "sft"), run("idle", "sft"), run("b", "baseline"), *tuned],
        token_losses=[loss(5, 2.0), loss(10, 1.0), loss(15, 1.5)],
        metric_scores=[score("b", 1, "Correctness", 0.5), score("t1", 1, "Correctness", 0.9), score("t2", 1, "Correctness", 0.4)])
    got = {r.sft_run_id: tuple(r)[1:] for r in compare.finetune_outcomes(spark, root).collect()}
    assert got["idle"] == (None, None, None, 0, None, None)
    assert got["s"][:4] == (10, 1.0, 1.5, 2) and abs(got["s"][4] - 0.15) < 1e-9 and got["s"][5] == 0.4


def test_records_with_any_field_names(spark, tmp_path):
    texts = ['{"question": "", "instruction": " q ", "output": [" a ", "", null, " ", "b"], "passage": " c "}',
             '{"instruction": 1.50, "output": 0}', '{"instruction": "  ", "output": "x"}', '{"instruction": "cut', None]
    rows = [{"record_id": i, "dataset": None, "split": "train", "record": t} for i, t in enumerate(texts)]
    rows += [rows[0], {"record_id": 9, "dataset": "d", "split": None, "record": '{"query": "q"}'}]
    got = {r.record_id: (r.question, r.answer, r.context, r.reason) for r in
           intake.ingest_source_records(spark, write_tables(spark, tmp_path, source_records=rows)).collect()}
    assert got == {0: ("q", "a\n\nb", " c ", None), 1: ("1.50", "0", "", None), 2: ("", "x", "", "missing_question"),
                   3: (None, None, None, "broken_record"), 4: (None, None, None, "broken_record"), 9: ("q", "", "", "no_fields")}


def test_contexts_are_judged_against_their_questions(spark, tmp_path):
    root = write_tables(spark, tmp_path, metric_defs=METRICS, qa_rows=[
        qa(1, "Why do the brakes squeal?", context="The brakes squeal when worn."), qa(2, dataset="bare")])
    got = evaluation.contextual_relevancy(spark, root).collect()
    assert [(r.dataset, r.row_id, r.error) for r in got] == [("ds", 1, None)] and 0 <= got[0].score <= 1
