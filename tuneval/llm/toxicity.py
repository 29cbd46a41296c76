"""Toxicity of documents: a linear classifier over character n-grams with naive Bayes weights.

What tells toxic documents apart is often not which n-grams they contain but how frequent these are.
So each n-gram counts as often as it occurs, relative to the length of the text, and is scaled by how
much more frequent it is in toxic documents than in others (its naive Bayes log ratio). A logistic
regression over these scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneval.llm.learning import balance, descend, labelled_texts, segments, sigmoid
from tuneval.llm.tables import held_out, land, read_table, small_batches, text_or_empty
from tuneval.llm.words import LOWER, text_bytes

SIZES = (4, 5)
BUCKETS = 1 << 18
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Shares of a text are summed as whole numbers of this unit, so that the order of rows doesn't matter.
UNIT = 1 << 40


def ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashed n-grams of each text in order, and how often each occurs; A-Z and a-z are the same."""
    data, at = text_bytes(texts)
    data = LOWER[data].astype(np.uint64) + np.uint64(1)
    hashed = []
    for n in SIZES:
        total = np.zeros(max(len(data) - n + 1, 0), np.uint64)
        for i in range(n if len(total) else 0):
            total = total * np.uint64(0x100000001B3) + data[i:len(data) - n + 1 + i]
        hashed.append(((total * FACTOR) >> np.uint64(46)).astype(np.int32))
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        found = np.sort(np.concatenate([values[a:max(b - n + 1, a)] for n, values in zip(SIZES, hashed)]))
        first = np.flatnonzero(np.diff(found, prepend=-1))
        yield found[first], np.diff(first, append=len(found))


def to_unit_length(times: np.ndarray) -> np.ndarray:
    return times / max(np.sqrt(np.square(times, dtype=float).sum()), 1.0)


def ngram_totals(sample: DataFrame) -> pa.Table:
    """For each n-gram of the labelled texts: its summed shares of clean and of toxic texts, its texts, and its occurrences."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, BUCKETS), np.int64)
        for batch in small_batches(batches):
            for label, (found, times) in zip(batch.column("label").to_pylist(), ngrams(batch.column("text"))):
                sums[label, found] += np.rint(times * (UNIT / max(times.sum(), 1))).astype(np.int64)
                sums[2, found] += 1
                sums[3, found] += times
        seen = np.flatnonzero(sums[2])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, *sums[:, seen])], ["ngram", "clean", "toxic", "texts", "times"])

    return (sample.mapInArrow(add_up, "ngram long, clean long, toxic long, texts long, times long")
            .groupBy("ngram").agg(*(F.sum(c).alias(c) for c in ("clean", "toxic", "texts", "times"))).toArrow().sort_by("ngram"))


class ScaledLinearModel:
    """Weights of the hashed n-grams: naive Bayes ratio times learned weight."""

    def __init__(self) -> None:
        self.weights, self.bias = np.zeros(BUCKETS), 0.0

    def learn(self, chosen: np.ndarray, scale: np.ndarray, rows: list[np.ndarray], values: list[np.ndarray],
              labels: np.ndarray, epochs: int = 15) -> None:
        """Fit the weights of the ``chosen`` n-grams; ``rows`` has their places in ``chosen`` for each text."""
        sizes, entries, weigh = np.array([len(r) for r in rows]), np.concatenate(rows), balance(labels)
        scaled = np.concatenate(values) * scale[entries]

        def gradients(w: dict, batch: np.ndarray) -> dict:
            inside = segments(sizes, batch)
            at, value, of = entries[inside], scaled[inside], np.repeat(np.arange(len(batch)), sizes[batch])
            y = sigmoid(np.bincount(of, value * w["linear"][at], len(batch)) + w["bias"][0])
            dy = weigh[batch] * (y - labels[batch]) / len(batch)
            return {"linear": np.bincount(at, dy[of] * value, len(chosen)) + 1e-5 * w["linear"], "bias": dy.sum(keepdims=True)}

        learned = descend({"linear": np.zeros(len(chosen)), "bias": np.zeros(1)}, gradients, len(labels), epochs, 128, 0.2)
        self.weights[chosen] = learned["linear"] * scale
        self.bias = float(learned["bias"][0])

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(np.array([self.weights[found] @ to_unit_length(times) for found, times in ngrams(texts)]) + self.bias)


def choose_ngrams(totals: pa.Table, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` n-grams that best tell the classes apart, and their log ratios; none without texts of both classes."""
    ngram, clean, toxic, texts, times = (totals[c].to_numpy() for c in ("ngram", "clean", "toxic", "texts", "times"))
    of_clean, of_toxic = clean.sum() / UNIT, toxic.sum() / UNIT
    if not (of_clean and of_toxic):
        return np.zeros(0, int), np.zeros(0)
    # Half an occurrence in one text of the smaller class.
    least = 0.5 * (of_clean + of_toxic) / times.sum() / min(of_clean, of_toxic)
    ratio = np.log(toxic / UNIT / of_toxic + least) - np.log(clean / UNIT / of_clean + least)
    best = np.sort(np.argsort(-np.abs(ratio) * np.sqrt(texts), kind="stable")[:keep])
    return ngram[best], ratio[best]


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_labelled: int = 10_000,
                   keep: int = 20_000) -> ScaledLinearModel:
    """Learn ``keep`` n-grams from at most ``max_labelled`` labelled documents; texts stay on the executors."""
    sample = land(labelled_texts(docs, labels, label, max_labelled), "labelled_texts")
    model = ScaledLinearModel()
    chosen, scale = choose_ngrams(ngram_totals(sample), keep)
    if not len(chosen):
        return model
    column = np.full(BUCKETS, -1, np.int32)
    column[chosen] = np.arange(len(chosen))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [(column[found], to_unit_length(times).astype(np.float32)) for found, times in ngrams(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "label": batch.column("label"),
                "found": pa.array([at[at >= 0].tobytes() for at, _ in rows], pa.binary()),
                "value": pa.array([value[at >= 0].tobytes() for at, value in rows], pa.binary())})

    encoded = sample.mapInArrow(encode, "doc_id long, label int, found binary, value binary").toArrow().sort_by("doc_id")
    model.learn(chosen, scale, [np.frombuffer(b, np.int32) for b in encoded["found"].to_pylist()],
                [np.frombuffer(b, np.float32) for b in encoded["value"].to_pylist()], np.array(encoded["label"].to_pylist(), float))
    return model


def score_toxicity(docs: DataFrame, model: ScaledLinearModel, threshold: float = 0.5) -> DataFrame:
    """Add to every ``doc_id`` its ``held_out`` mark, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    Whole texts are read. Null and empty texts have no n-grams and get the model's bias; equal texts
    get equal scores. A model without labelled texts of both kinds scores everything 0.5.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(batch.column("text")))], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), text_or_empty("text").alias("text"))
            .mapInArrow(score, "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones."""
    docs = read_table(spark, root, "documents")
    return score_toxicity(docs, train_toxicity(docs, read_table(spark, root, "labels")))
