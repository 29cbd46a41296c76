"""Jobs without a SQL statement, checked against brute force, round trips or their parts."""

import json

from pyspark.sql import functions as F
from tuneval.functions.replies import check_reply
from tuneval.operators.calls import with_reply_status
from tuneval.plans import evaluation, judging, reports, sft
from tuneval.sources.tables import read_table


def rank_error_ok(values, v, q, n):
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_score_quantiles_within_rank_error(spark, sf001, odd):
    for root in (sf001, odd):
        eff = {}
        for r in reports.merge_scores(spark, root).where(F.col("score").isNotNull()).collect():
            eff.setdefault((r["run_id"], r["metric"]), []).append(r["score"])
        for r in reports.approx_score_quantiles(spark, root).collect():
            values = eff[(r["run_id"], r["metric"])]
            assert r["n"] == len(values)
            for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
                assert r[col] in values and rank_error_ok(values, r[col], q, len(values))


def test_token_quantiles_within_rank_error(spark, sf001):
    calls = read_table(spark, sf001, "judge_calls").dropDuplicates(["request_id", "attempt"]).where("error IS NULL")
    usage = {}
    for r in calls.collect():
        u = r["tokens"] if r["tokens"] is not None else r["prompt_chars"] // 4 + r["max_tokens"]
        usage.setdefault(r["judge"], []).append(u)
    for r in judging.approx_token_quantiles(spark, sf001).collect():
        values = usage[r["judge"]]
        assert r["n"] == len(values)
        assert rank_error_ok(values, r["p50"], 0.5, len(values)) and rank_error_ok(values, r["p95"], 0.95, len(values))


def test_judge_reply_scores_match_a_plain_pass(spark, sf001):
    calls = read_table(spark, sf001, "judge_calls").dropDuplicates(["request_id", "attempt"]).collect()
    best = {}
    # The extraction rule has its own tests; this pass reuses the extracted text.
    extracted = {(r["request_id"], r["attempt"]): r["extracted"] for r in judging.extract_json(spark, sf001).collect()}
    for c in calls:
        if c["metric"] != "Correctness" or c["schema_name"] != "score" or c["reply"] is None:
            continue
        out = check_reply(extracted[(c["request_id"], c["attempt"])], "score")
        if not (out["parses"] and out["schema_ok"]):
            continue
        key = (c["run_id"], c["row_id"])
        cand = (c["ts"], c["attempt"], c["request_id"], out["score"] / 10.0)
        best[key] = max(best.get(key, cand), cand)
    got = {(r["run_id"], r["row_id"]): (r["request_id"], r["judge_score"])
           for r in judging.judge_reply_scores(spark, sf001).collect()}
    assert got == {k: (v[2], v[3]) for k, v in best.items()}


def test_resubmission_ends_every_invalid_request(spark, sf001, tmp_path):
    requests = evaluation.replay_requests(read_table(spark, sf001, "judge_calls"))
    attempts = with_reply_status(evaluation.judge_rounds(requests, evaluation.REPLAY_JUDGE, str(tmp_path / "log")))
    out = {r["request_id"]: r for r in attempts.groupBy("request_id").agg(
        F.count("*").alias("n_attempts"), F.max(F.struct("attempt", "status")).getField("status").alias("final_status"),
        F.max(F.col("status") == "invalid").alias("resubmitted")).collect()}
    statuses = {r["request_id"]: r["status"] for r in judging.validate_replies(spark, sf001).collect()}
    for r in out.values():
        assert r["final_status"] in ("valid", "text", "error", "invalid")
        if r["resubmitted"]:
            assert r["final_status"] == "valid" or r["n_attempts"] == 5
    assert any(r["resubmitted"] for r in out.values()) == ("invalid" in statuses.values())


def test_prepared_sft_data_is_consistent(spark, sf001, tmp_path):
    table = sft.prepare_sft_data(spark, sf001, out=str(tmp_path / "sft")).collect()
    plan = {r["dataset"]: r for r in sft.training_plan(spark, sf001).collect()}
    by_ds = {}
    for r in table:
        assert len(r["labels"]) == len(r["input_ids"])
        assert r["total_steps"] == plan[r["dataset"]]["total_steps"]
        if r["split"] == "train":
            by_ds.setdefault(r["dataset"], []).append(r["position"])
        else:
            assert r["position"] is None
    for ds, pos in by_ds.items():
        assert sorted(pos) == list(range(len(pos))) and len(pos) == plan[ds]["n_rows"]


def test_adapter_plan_joins_its_parts(spark, sf001):
    best = {r["run_id"]: r for r in sft.best_checkpoint(spark, sf001).collect()}
    for r in sft.finetune_adapters(spark, sf001).collect():
        if r["run_id"] in best:
            assert (r["best_step"], r["best_loss"]) == (best[r["run_id"]]["best_step"], best[r["run_id"]]["best_loss"])


def test_repair_keeps_values(spark, sf001):
    extracted = {(r["request_id"], r["attempt"]): r["extracted"] for r in judging.extract_json(spark, sf001).collect()}
    for r in judging.repair_json(spark, sf001).collect():
        text = extracted[(r["request_id"], r["attempt"])]
        if r["parses"]:
            assert json.loads(r["repaired"]) == json.loads(text, strict=False)
        else:
            assert r["repaired"] == text
