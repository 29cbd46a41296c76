"""Error patterns: blanks for what varies, every error counted once."""

from pyspark.sql import functions as F

from tests.tables import call, gen, run, score, write_tables
from tuneval.functions.text import has_text
from tuneval.plans.errors import error_patterns, message_patterns
from tuneval.sources.tables import read_table


def test_what_varies_becomes_a_blank(spark):
    # Made-up messages.
    names = ["ada", "bo", "cy", "di", "éva", "flo"]
    want = {f"user {n} has no access": "user <*> has no access" for n in names}
    want |= {f"{a} asked {b}": "<*> asked <*>" for a in names for b in names}
    want |= {f"disk {w} failed": f"disk {w} failed" for w in ("one", "two", "three", "four")}
    want |= {"  request 7f3a-99\n timed out after 12.5 s ": "request <*> timed out after <*> s",
             "request req_8 timed out after 3 s": "request <*> timed out after <*> s",
             "Error code: 429": "Error code: <*>", "oops": "oops", "x" * 50_000: "x" * 50_000}
    for tasks in (1, 7):
        rows = spark.createDataFrame([(m,) for m in want], "message string").repartition(tasks)
        assert {r.message: r.pattern for r in message_patterns(rows).collect()} == want


def test_one_row_a_fault(spark, tmp_path):
    calls = [call(f"q{i}", 1, i, error=f"timeout of request {i}") for i in range(4)]
    root = write_tables(spark, tmp_path, runs=[run("r")], judge_calls=calls + calls[:2] + [call("ok", 1, 9), call("blank", 1, 9, error=" ")],
                        metric_scores=[score("s", 1, "Correctness", None, error="timeout of request 77")],
                        generations=[gen("s", 1, None, error="out of memory")])
    got = {r.pattern: r for r in error_patterns(spark, root).collect()}
    timeout = got.pop("timeout of request <*>")
    assert (timeout.n_runs, timeout.n_calls, timeout.n_scores, timeout.n_generations, timeout.example) == (2, 4, 1, 0, "timeout of request 0")
    assert (timeout.last_at - timeout.first_at).seconds == 3
    assert [(r.pattern, r.n_runs, r.n_generations) for r in got.values()] == [("out of memory", 1, 1)]


def test_every_recorded_error_is_counted(spark, sf001, odd):
    for root in (sf001, odd):
        total = error_patterns(spark, root).agg(F.sum("n_calls")).first()[0]
        assert total == read_table(spark, root, "judge_calls").where(has_text("error")).select("request_id", "attempt").distinct().count()
