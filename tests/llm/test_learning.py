"""The classifiers on the labels that they haven't seen, and on rows without labels."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tuneval.llm.quality import AttentionModel, drop_poor_documents, encode_passages, score_quality, train_quality
from tuneval.llm.tables import read_table
from tuneval.llm.toxicity import score_toxicity, train_toxicity


def accuracy(scored, labels, label):
    seen = scored.where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull())
    return seen.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


@pytest.mark.parametrize("label, train, score, least", [
    ("quality", train_quality, score_quality, 0.97), ("toxic", train_toxicity, score_toxicity, 0.92)])
def test_held_out_accuracy(spark, label, train, score, least):
    root = os.path.join(data_dir(), "sf0.1")
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    assert accuracy(score(docs, train(docs, labels)), labels, label) >= least


def test_toxic_documents_are_found_in_every_language(spark):
    root = os.path.join(data_dir(), "sf0.1")
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    seen = score_toxicity(docs, train_toxicity(docs, labels)).where("held_out").join(labels, "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    found = {r.lang: r.found for r in seen.where("toxic = 1").groupBy("lang").agg(F.avg("predicted").alias("found")).collect()}
    assert set(found) >= {"de", "en", "es", "fr"} and min(found.values()) >= 0.75, found
    assert seen.where("toxic = 0").agg(F.avg("predicted")).first()[0] <= 0.01


@pytest.mark.parametrize("label, train, score", [("quality", train_quality, score_quality), ("toxic", train_toxicity, score_toxicity)])
def test_odd_rows_and_missing_labels(spark, label, train, score):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b " * 5000), (4, "é"), (4, "é")], "doc_id long, text string")
    labels = spark.createDataFrame([(3, 1), (4, None)], f"doc_id long, {label} int")
    rows = score(docs, train(docs, labels)).collect()
    assert len(rows) == 5 and {r.score for r in rows} == {0.5}
    assert score(docs.where("false"), train(docs.where("false"), labels)).count() == 0


def test_rejected_documents_go(spark, odd):
    docs, labels = read_table(spark, odd, "documents"), read_table(spark, odd, "labels")
    left = drop_poor_documents(docs, labels)
    assert left.columns == docs.columns and 0 < left.count() < docs.count()


def test_a_text_gets_the_same_score_beside_any_others():
    """Made-up texts next to blank, indented and long ones."""
    rng = np.random.default_rng(2)
    text = lambda letters, n: " ".join("".join(rng.choice(list(letters), 4)) for _ in range(n)) + "."
    texts = [text("abcde" if i % 2 else "vwxyz", int(rng.integers(1, 130))) for i in range(300)]
    model = AttentionModel(encode_passages(pa.array(texts)), np.arange(300) % 2.0)
    assert ((model.score(encode_passages(pa.array(texts))) > 0.5) == np.arange(300) % 2).mean() > 0.95
    for other in (None, "", " \n " * 500, "\n\n\t  " + texts[0], "x " * 3000):
        for mine in texts[:6] + ["", "  lone", "end \n"]:
            alone = model.score(encode_passages(pa.array([mine])))[0]
            beside = model.score(encode_passages(pa.array([other, mine, other, other])))[1]
            assert abs(alone - beside) < 1e-9
