"""Best passages against a score computed for every pair, and the evidence for recorded claims."""

import math
import os
import random
import re
from collections import Counter

import pytest

from tuneval.functions.text import WHITESPACE
from tuneval.operators.retrieval import best_passages
from tuneval.plans.evidence import claim_evidence
from tuneval.plans.recorded import claim_verdicts
from tuneval.sources.tables import read_table


def words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text or "")]


def every_pair(texts, passages, k):
    """(dataset, text, rank) -> (passage, score), without an index."""
    out = {}
    for dataset in {d for d, _ in texts}:
        docs = {p: Counter(words(p)) for d, p in passages if d == dataset and words(p)}
        mean = sum(sum(c.values()) for c in docs.values()) / max(len(docs), 1)
        having = Counter(w for c in docs.values() for w in c)
        for text in {x for d, x in texts if d == dataset}:
            scores = []
            for p, c in docs.items():
                common = set(words(text)) & set(c)
                if common:
                    s = sum(math.log(1 + (len(docs) - having[w] + 0.5) / (having[w] + 0.5)) * 2.2 * c[w]
                            / (c[w] + 0.3 + 0.9 * sum(c.values()) / mean) for w in common)
                    scores.append((-round(s, 6), p.encode(), p, s))
            for rank, (_, _, p, s) in enumerate(sorted(scores)[:k], 1):
                out[dataset, text, rank] = (p, s)
    return out


def same(got, want):
    assert got.keys() == want.keys()
    for key, (passage, score) in want.items():
        assert got[key][0] == passage and math.isclose(got[key][1], score, abs_tol=1e-6), key


def test_no_better_passage_is_missed(spark):
    rng = random.Random(8)
    vocabulary = ["the", "a", "of"] * 30 + ["Brake", "brake", "öl", "ΣΑΣ", "x1", "7"] * 4 + [f"w{i}" for i in range(60)]
    text = lambda n: rng.choice([" ", ", ", "_"]).join(rng.choices(vocabulary, k=rng.randint(0, n)))
    passages = {(rng.choice("dde"), text(25)) for _ in range(400)} | {("d", None), ("d", ""), ("d", "the the"), ("d", "The, the"), ("f", "lonely")}
    texts = {(rng.choice("de"), text(9)) for _ in range(80)} | {("d", None), ("d", "the"), ("e", "unheard"), ("f", "the lonely"), ("g", "the")}
    found = best_passages(spark.createDataFrame(sorted(texts, key=str), "dataset string, text string"),
                          spark.createDataFrame(sorted(passages, key=str), "dataset string, passage string"), 3).collect()
    same({(r.dataset, r.text, r["rank"]): (r.passage, r.score) for r in found}, every_pair(texts, passages, 3))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_evidence_of_recorded_claims(spark, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rows = {r.row_id: r for r in read_table(spark, root, "qa_rows").collect()}
    own = {i: [p.strip(WHITESPACE) for p in ([p for p in r.retrieval_context or [] if p is not None] or [r.context]) if p is not None]
           for i, r in rows.items()}
    passages = {(rows[i].dataset, p) for i, ps in own.items() for p in ps}
    claims = [c for c in claim_verdicts(spark, root).collect() if c.row_id in rows]
    best = every_pair({(rows[c.row_id].dataset, c.claim) for c in claims}, passages, 3)
    want = {(c.run_id, c.row_id, c.position, rank): best[rows[c.row_id].dataset, c.claim, rank]
            for c in claims for rank in (1, 2, 3) if (rows[c.row_id].dataset, c.claim, rank) in best}
    got = claim_evidence(spark, root).collect()
    assert want and len(got) == len(want)
    same({(r.run_id, r.row_id, r.position, r["rank"]): (r.passage, r.score) for r in got}, want)
    assert all(r.in_context == (r.passage in own[r.row_id]) for r in got) and {r.in_context for r in got} == {True, False}
