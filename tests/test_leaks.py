"""Leaked questions against an edit distance computed for every pair, and comparisons without them."""

import random

from tests.tables import qa, run, score, write_tables
from tuneval.plans.leaks import leak_free_comparison, leaked_questions, similar_texts


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_texts_misses_no_pair(spark):
    rng = random.Random(6)
    texts = {"", "a", "ab", "é", "\U0001f600b", "how do i stop this", "how do i stop this?"}
    while len(texts) < 160:
        text = list(rng.choice(sorted(texts)) if rng.random() < 0.7 else "".join(rng.choices("abé ", k=rng.randint(0, 25))))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(text))
            text[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "\U0001f600"])
        texts.add("".join(text))
    one, two = sorted(texts)[::2], sorted(texts)[1::2]
    table = lambda values: spark.createDataFrame([(v,) for v in values], "text string")
    for most in (1, 3):
        want = {(a, b, distance(a, b)) for a in one for b in two if distance(a, b) <= most}
        assert len(want) > 20 and {tuple(r) for r in similar_texts(table(one), table(two), most).collect()} == want


def test_leaks_and_comparison_without_them(spark, tmp_path):
    # Made-up rows: case 1 is trained on, case 2 nearly (in another dataset), case 3 isn't.
    rows = [qa(1, "Why  does it click?"), qa(2, "How do I bleed brakes?"), qa(3, "Where is the fuse box?"), qa(4, "  "),
            qa(11, "why does it click?", split="train"), qa(12, "why does it clicks?", split="train"), qa(13, "Why does it click?", split="train"),
            qa(14, "how do i bleed the brake?", split="train", dataset="other"), qa(15, "How do I bleed brake?", split="train", dataset="other"),
            qa(16, "Where is the fuse box?", split="train", answer=" "), qa(17, "Where is the fuse box?", split="validation")]
    tuned = run("t", "tuned", "b") | {"sft_run_id": "s"}
    runs = [run("b", "baseline"), tuned, run("s", "sft"), run("u", "tuned", "b"), run("x", "tuned", "missing")]
    scores = [score(r, i, "Correctness", v) for r, values in {"b": (0.2, 0.2, 0.5), "t": (1.0, 0.4, 0.5), "u": (0.2, 0.3, 0.5)}.items()
              for i, v in enumerate(values, 1)]
    root = write_tables(spark, tmp_path, qa_rows=rows + rows[:5], runs=runs, metric_scores=scores)
    assert {tuple(r) for r in leaked_questions(spark, root).collect()} == {(1, "ds", 0, 3, 11), (2, "other", 1, 1, 15)}
    got = {r.run_id: r for r in leak_free_comparison(spark, root).collect()}
    assert (got["t"].n_cases, got["t"].n_leaked, round(got["t"].change, 9), round(got["t"].clean_change, 9)) == (3, 1, round(1 / 3, 9), 0.1)
    assert got["t"].verdict != got["t"].clean_verdict
    assert got["u"].n_leaked == 0 and got["u"].change == got["u"].clean_change
    assert (got["x"].n_cases, got["x"].change, got["x"].verdict) == (0, None, None)
