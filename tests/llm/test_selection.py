"""Source budgets, nearest vectors and URL rules."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from tuneval.llm.mixing import document_mix, draw_mix, mix_sources, source_budgets
from tuneval.llm.neighbours import nearest
from tuneval.llm.url_rules import judge_urls


@pytest.fixture
def docs(spark):
    sizes = {("web", "en", "a"): 400, ("web", "en", "b"): 20, ("web", "de", "c"): 30, ("books", "en", None): 50}
    rows = [(*path, "w " * (1 + i % 3)) for path, n in sizes.items() for i in range(n)]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, domain string, lang string, source string, text string")


def test_shortages_go_to_siblings_before_ancestors(docs):
    rows = mix_sources(docs, total=400, max_epochs=2, weights={("web",): 3, ("books",): 1}).collect()
    budget = {(r.domain, r.lang, r.source): r.source_budget for r in rows}
    # web gets 300: de has 118 words in two passes, en the other 182; of these b has 78.
    words = {k: sum(r.tokens for r in rows if (r.domain, r.lang, r.source) == k) for k in budget}
    de, b = 2 * words["web", "de", "c"], 2 * words["web", "en", "b"]
    assert budget["books", "en", None] == 100 and budget["web", "de", "c"] == pytest.approx(min(150, de))
    en = 300 - min(150, de)
    assert budget["web", "en", "b"] == pytest.approx(min(en / 2, b))
    assert budget["web", "en", "a"] == pytest.approx(en - min(en / 2, b))
    for path, amount in budget.items():
        used = sum(r.copies * r.tokens for r in rows if (r.domain, r.lang, r.source) == path)
        assert amount - 1e-6 <= used < amount + 3


def test_budget_of_branches_without_weight_goes_to_others(docs):
    rows = mix_sources(docs, total=180, max_epochs=2, weights={("web", "en", "a"): 0, ("books",): 0}).collect()
    budget = {(r.domain, r.lang, r.source): r.source_budget for r in rows}
    words = sum(r.tokens for r in rows if r.source == "b")
    # Half of the budget is more than two passes over b, so c gets the rest.
    assert 2 * words < 90 and budget["web", "en", "b"] == 2 * words
    assert budget["web", "de", "c"] == pytest.approx(180 - 2 * words)
    assert budget["web", "en", "a"] == budget["books", "en", None] == 0


def test_budgets_need_no_python_workers(spark, capsys):
    sources = spark.range(3).selectExpr("concat('s', id) source", "10 * (id + 1) tokens")
    budgets = source_budgets(sources, ["source"], 20, 1, {("s1",): 2, ("s2",): 3})
    budgets.explain()
    assert "ExistingRDD" not in capsys.readouterr().out
    assert {r.source: r.budget for r in budgets.collect()} == pytest.approx({"s0": 20 / 6, "s1": 40 / 6, "s2": 10})


def test_documents_are_mixed_to_unequal_weights(spark):
    rows = (document_mix(spark, os.path.join(data_dir(), "sf0.1")).select("lang", "source", "source_budget").distinct().collect())
    total = {lang: sum(r.source_budget for r in rows if r.lang == lang) for lang in ("en", "de", "fr", "es")}
    assert [total[lang] / total["es"] for lang in ("en", "de", "fr")] == pytest.approx([3, 2, 2])
    english = {r.source: r.source_budget for r in rows if r.lang == "en"}
    assert [english[s] / english["src2"] for s in ("src0", "src1")] == pytest.approx([2, 0.5])


def test_corpus_keeps_all_words_when_mixed(spark):
    even = spark.createDataFrame([(i, "en", f"web{i % 4}", "one two three") for i in range(40)], "doc_id long, lang string, source string, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.mix(spark, even, "").collect()) == list(range(40))
    uneven = even.where("source != 'web0' or doc_id < 20")
    assert corpus_pipeline.mix(spark, uneven, "").count() >= uneven.count()


def test_mix_repeats_rows_and_ignores_empty_tables(docs):
    copies = {r.doc_id: r.copies for r in mix_sources(docs, fraction=1.5).collect()}
    drawn = draw_mix(docs, fraction=1.5)
    counts = {r.doc_id: r["count"] for r in drawn.groupBy("doc_id").count().collect()}
    assert drawn.columns == docs.columns and counts == {i: n for i, n in copies.items() if n}
    assert mix_sources(docs.where("false")).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 32))
    vectors = (centres[rng.integers(0, 20, 1500)] + 0.6 * rng.standard_normal((1500, 32))).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    odd = [(5000, None, 0), (5050, [0.0] * 32, 0), (5100, [float("nan")] * 32, 0), (5150, [], 0), (5200, [1.0, None], 0), (5250, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int").repartition(3)
    found = nearest(table, F.col("vec_id") % 50 == 0, block_vectors=400, block_queries=20).collect()
    exact = vectors.astype(np.float64)
    norms = np.sqrt((exact * exact).sum(axis=1))
    hits = total = 0
    for query in range(0, 1500, 50):
        scores = (exact * exact[query]).sum(axis=1) / (norms * norms[query])
        best = [int(i) for i in np.lexsort((np.arange(1500), -scores)) if i != query][:5]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(r.score == pytest.approx(scores[r.vec_id], abs=1e-12) for r in own)
        hits, total = hits + len({r.vec_id for r in own} & set(best)), total + 5
    assert hits / total >= 0.95 and {r.query_id for r in found} == set(range(0, 1500, 50))
    assert nearest(table.where("false"), F.col("vec_id") % 50 == 0).count() == 0


@pytest.mark.parametrize("url, host, path, rule", [
    ("http://WWW.Example.com/en/1?x=/de/", "www.example.com", "/en/1", "www.example.com/en/"),
    ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/"),
    ("http://a.example.com/en", "a.example.com", "/en", "com/"),
    ("http://notexample.com/en/x", "notexample.com", "/en/x", "com/"),
    ("https://x.net/fr/1", "x.net", "/fr/1", "net/fr/"),
    ("https://x.net/french/1", "x.net", "/french/1", "net/fren"),
    ("http://x.com", "x.com", "", None), ("http://x.com#/en/", "x.com", "", None), ("x.com/en/", "", "", None), (None, "", "", None)])
def test_url_rules(spark, url, host, path, rule):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/fr/"), ("allow", "net/fren"),
             ("allow", "net/fr/")]
    row = judge_urls(spark.createDataFrame([(1, url, "old")], "page_id long, url string, rule string"), rules, default="block").first()
    verdict = "allow" if rule in ("com/", "www.example.com/en/", "net/fren") else "block"
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)
