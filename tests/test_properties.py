"""Properties: partitioning independence, permutations, window edges, prompt prefixes, masks."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.tables import call, write_tables
from tuneval.operators.calls import rolling_usage
from tuneval.operators.ranking import rank_within
from tuneval.plans import intake, sft
from tuneval.sources.tables import read_table


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_rank_within_equals_window(spark, sf001, partitions):
    cases = read_table(spark, sf001, "generations").select("run_id", "row_id").distinct()
    ours = rank_within(cases, ["run_id"], [F.col("row_id")], "idx", partitions=partitions)
    plain = cases.withColumn("idx", F.row_number().over(Window.partitionBy("run_id").orderBy("row_id")) - 1)
    assert sorted(ours.collect()) == sorted(plain.select("run_id", "row_id", "idx").collect())


def test_shuffle_is_a_permutation_and_partition_free(spark, sf001):
    a = intake.shuffle_train(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = intake.shuffle_train(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a.collect()) == sorted(b)
    for ds in {r["dataset"] for r in b}:
        pos = sorted(r["position"] for r in b if r["dataset"] == ds)
        assert pos == list(range(len(pos)))


def brute_force_usage(calls, rpm=120, limit=140_000):
    out = {}
    for c in calls:
        before = [d for d in calls if d["judge"] == c["judge"] and d["ts"] > c["ts"] - dt.timedelta(seconds=60)
                  and (d["ts"] < c["ts"] or (d["ts"] == c["ts"] and (d["request_id"], d["attempt"])
                                             < (c["request_id"], c["attempt"])))]
        tokens = sum(d["tokens"] if d["tokens"] is not None else d["prompt_chars"] // 4 + d["max_tokens"]
                     for d in before)
        est = c["prompt_chars"] // 4 + c["max_tokens"]
        out[(c["request_id"], c["attempt"])] = (len(before), tokens, len(before) >= rpm or tokens + est > limit)
    return out


def test_rolling_usage_matches_brute_force(spark, tmp_path):
    rnd = random.Random(7)
    # Made-up call log: bursts across minute boundaries, equal timestamps, two judges, missing usage.
    calls = [call(f"r{i:03d}", 1 + i % 2, rnd.choice([0, 30, 59.999999, 60, 61, 119.5, 120, 180]) + rnd.randint(0, 3),
                  judge=rnd.choice(["a", "a", "a", "b"]), tokens=rnd.choice([None, 30_000, 50_000]))
             for i in range(60)]
    calls += [call("x1", 1, 0, judge="c"), call("x2", 1, 60, judge="c")]  # exactly 60 s apart
    root = write_tables(spark, tmp_path, judge_calls=calls)
    got = {(r["request_id"], r["attempt"]): (r["calls_before"], r["tokens_before"], r["over_budget"])
           for r in rolling_usage(read_table(spark, root, "judge_calls"), rpm=5).collect()}
    assert got == brute_force_usage(calls, rpm=5)
    assert got[("x2", 1)][0] == 0


def test_prompt_is_prefix_of_training_text(spark, sf001):
    prompts = {r["row_id"]: r["prompt"] for r in sft.build_prompts(spark, sf001).collect()}
    text = sft.sft_text(read_table(spark, sf001, "qa_rows"), read_table(spark, sf001, "chat_templates"))
    both = [(prompts[r["row_id"]], r["text"]) for r in text.collect() if r["row_id"] in prompts]
    for prompt, full in both:
        assert full.startswith(prompt)


def test_cut_off_response_is_flagged(spark, sf001):
    masked = sft.mask_responses(spark, sf001, max_len=20).collect()
    assert masked and all(r["response_cut_off"] and r["truncated"] for r in masked)


def test_unknown_template_is_rejected(spark, sf001):
    with pytest.raises(ValueError):
        sft.mask_responses(spark, sf001, template="im_block")


def test_results_do_not_depend_on_row_order(spark, sf001, tmp_path):
    qa = read_table(spark, sf001, "qa_rows")
    shuffled = qa.orderBy(F.rand(3)).repartition(5)
    for name in ("runs", "metric_defs", "chat_templates", "generations", "metric_scores", "judge_calls",
                 "checkpoint_lines", "token_losses", "conversations"):
        read_table(spark, sf001, name).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    shuffled.write.parquet(os.path.join(tmp_path, "qa_rows.parquet"))
    for job in (intake.sample_eval, intake.sample_eval_by_category, intake.shuffle_train, sft.training_plan):
        assert sorted(job(spark, sf001).collect()) == sorted(job(spark, str(tmp_path)).collect())


@pytest.mark.parametrize("job", ["metric_summary", "triage", "regression_cases", "best_cases", "assign_index",
                                 "per_case_scores"])
def test_results_do_not_depend_on_shuffle_partitions(spark, sf001, job):
    from tests.compare import assert_same
    from tuneval.plans import reports

    first = getattr(reports, job)(spark, sf001).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        # Means may differ in the last bit with the summation order; the comparison allows that.
        assert_same(getattr(reports, job)(spark, sf001), first, job)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_clusters_partition_the_cases(spark, sf001):
    from tuneval.plans import reports

    tri = reports.triage(spark, sf001)
    counts = reports.triage_counts(spark, sf001).collect()
    assert tri.count() == tri.select("run_id", "row_id").distinct().count()
    assert all(c["n_a"] + c["n_b"] + c["n_c"] == c["n_total"] for c in counts)
    assert sum(c["n_total"] for c in counts) == tri.count()
