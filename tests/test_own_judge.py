"""A judge client of the caller's own: its scores, and what is judged again after stops and changes."""

import json
import os
import re
import sys
import time

import pytest
from pyspark import cloudpickle

from tests.tables import gen, qa, write_tables
from tuneval.backends.judge import JudgeError, WordShareJudge
from tuneval.plans.evaluation import score_with_own_judge
from tuneval.sources.tables import read_table

# Executors don't have this file, so its judges are sent along.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class CountingJudge:
    """Notes each call in a folder. While there is a file ``stop``, it ends its task at row 7 after other calls."""

    name = "counting"

    def __init__(self, folder, settings="a"):
        self.folder, self.settings = str(folder), settings

    def call(self, request, attempt):
        if request["row_id"] == 7 and os.path.exists(f"{self.folder}/stop"):
            time.sleep(4)
            raise KeyboardInterrupt
        open(f"{self.folder}/{request['row_id']}-{attempt}-{time.time_ns()}", "w").close()
        if request["row_id"] == 3:
            raise ValueError("made-up failure")
        if request["row_id"] == 4 and attempt == 1:
            return "not JSON", 5
        return json.dumps({"score": len(request["answer"]) % 11, "reason": "length"}), 5


def calls(folder):
    return [int(name.split("-")[0]) for name in os.listdir(folder) if name != "stop"]


def tables(spark, path, answers):
    return write_tables(spark, path, qa_rows=[qa(i) for i in answers], generations=[gen("r", i, a) for i, a in answers.items()])


def test_a_stop_loses_only_unfinished_tasks(spark, tmp_path):
    folder, log = tmp_path / "calls", str(tmp_path / "log")
    folder.mkdir()
    answers = {i: "x" * i for i in range(120)} | {5: "long " * 60_000}
    root = tables(spark, tmp_path / "data", answers)
    score = lambda **judge: {r.row_id: (r.score, r.failed) for r in
                             score_with_own_judge(spark, root, CountingJudge(folder, **judge), log, chunk=4).collect()}
    (folder / "stop").touch()
    with pytest.raises(Exception, match="KeyboardInterrupt"):
        score()
    saved = {r.row_id for r in spark.read.parquet(log).collect()}
    assert len(saved) > 20 and 7 not in saved
    (folder / "stop").rename(tmp_path / "stopped")
    before = len(calls(folder))
    want = {i: (None, True) if i == 3 else (len(a) % 11 / 10, False) for i, a in answers.items()}
    assert score() == want
    # What was saved isn't judged again, however often the job is started.
    assert len(calls(folder)) - before == 120 - len(saved) + (4 not in saved or calls(folder).count(4) > 1)
    total = len(calls(folder))
    assert score() == want and len(calls(folder)) == total

    tables(spark, tmp_path / "data", answers | {9: "another answer"})
    assert score()[9] == (len("another answer") % 11 / 10, False) and len(calls(folder)) == total + 1
    assert score(settings="b")[10] == want[10] and len(calls(folder)) == total + 1 + 121


def test_errors_that_may_pass_are_tried_again(spark, tmp_path):
    class Flaky(WordShareJudge):
        def call(self, request, attempt):
            if attempt < 2:
                raise JudgeError("made-up network failure")
            return super().call(request, attempt)

    root = tables(spark, tmp_path / "data", {1: "a."})
    assert [(r.score, r.failed) for r in score_with_own_judge(spark, root, Flaky(), str(tmp_path / "log")).collect()] == [(1.0, False)]


def test_scores_of_every_answer(spark, sf001, odd):
    for root in (sf001, odd):
        expected = {r.row_id: r.answer or "" for r in read_table(spark, root, "qa_rows").collect()}
        chosen = {}
        for r in read_table(spark, root, "generations").collect():
            best = chosen.setdefault((r.run_id, r.row_id), [])
            if r.generated_answer is not None:
                best.append((-r.finished_at.timestamp(), r.generated_answer))
        words = lambda text: set(re.findall("[a-z0-9]+", "".join(c.lower() if c.isascii() else c for c in text)))
        want = {}
        for (run, row), answers in chosen.items():
            target = words(expected.get(row, ""))
            shared = len(target & words(min(answers)[1] if answers else ""))
            want[run, row] = (10 * shared // len(target) / 10, False) if target else (None, True)
        got = {(r.run_id, r.row_id): (r.score, r.failed) for r in score_with_own_judge(spark, root).collect()}
        assert got == want
