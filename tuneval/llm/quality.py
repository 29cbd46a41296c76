"""Document quality from its passages: multiple-instance learning with gated attention.

A label says whether a whole document is good, not which passage makes it bad. Every passage is
encoded from its characters and from the vectors of its words, a gated attention weighs the passages,
and the weighted mean of their codes is scored. Word vectors, encoder and attention are all learned
from the document labels. One page of debris in a long text can so decide its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneval.llm.learning import balance, descend, labelled_texts, segments, sigmoid
from tuneval.llm.tables import held_out, land, read_table, short_batches, small_batches, text_or_empty, with_ids
from tuneval.llm.words import split_words, text_bytes

PASSAGE_WORDS = 50
#: Characters that are told apart in a passage, one group a line; letters outside ASCII are last.
GROUPS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".,;:", "!?",
          "|", "'\"()-", "#$%&*+=@^~_", "<>[]{}/\\`")
GROUP_OF = np.array([next((i for i, g in enumerate(GROUPS) if chr(b) in g), len(GROUPS)) for b in range(256)])
N_FEATURES = len(GROUPS) + 1 + 4
#: Words have one of so many vectors, by their hash.
VECTOR_BITS = 13


class Passages(NamedTuple):
    """Passages of 50 words: ``sizes`` has the number of each text, ``counts`` the words of each passage,
    ``words`` their vectors' numbers, one passage after another."""

    features: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    words: np.ndarray

    def of(self, chosen: np.ndarray) -> Passages:
        """The passages of the chosen texts."""
        inside = segments(self.sizes, chosen)
        in_text = np.add.reduceat(self.counts, np.cumsum(self.sizes) - self.sizes)
        return Passages(self.features[inside], self.sizes[chosen], self.counts[inside], self.words[segments(in_text, chosen)])

    def mean_of(self, vectors: np.ndarray) -> np.ndarray:
        """The mean vector of the words of each passage; zeros without words."""
        out = np.zeros((len(self.counts), vectors.shape[1]), vectors.dtype)
        full = self.counts > 0
        if full.any():
            first = (np.cumsum(self.counts) - self.counts)[full]
            out[full] = np.add.reduceat(vectors[self.words], first) / self.counts[full, None]
        return out


def encode_passages(texts: pa.Array) -> Passages:
    """Each text's passages, from its first word on, with their features and words.

    Features are the shares of the character groups, the mean length of a word, the shares of words
    that repeat the one before or any in the passage, and the passage's fill. The last passage ends with
    its text. A text without words has one passage of zeros.
    """
    words = split_words(texts)
    in_row = np.bincount(words.row, minlength=len(texts))
    place = np.arange(len(words.row)) - np.repeat(np.cumsum(in_row) - in_row, in_row)
    first = np.flatnonzero(place % PASSAGE_WORDS == 0)
    sizes = np.maximum(-(-in_row // PASSAGE_WORDS), 1)
    features = np.zeros((sizes.sum(), N_FEATURES), np.float32)
    counts = np.zeros(len(features), np.int64)
    numbers = (words.hash >> np.uint64(64 - VECTOR_BITS)).astype(np.uint16)
    if not len(first):
        return Passages(features, sizes, counts, numbers)
    start = words.begin[first]
    end = np.minimum(np.append(start[1:], len(words.data)), text_bytes(texts)[1][words.row[first] + 1])
    length = end - start
    passage = np.repeat(np.arange(len(first)), length)
    inside = np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)
    width = len(GROUPS) + 1
    shares = np.bincount(passage * width + GROUP_OF[words.data[inside]], minlength=len(first) * width)
    count = np.diff(np.append(first, len(words.row)))
    of_word = np.repeat(np.arange(len(first)), count)
    again = np.zeros(len(words.row), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (of_word[1:] == of_word[:-1])
    order = np.lexsort((words.hash, of_word))
    known = np.zeros(len(words.row), bool)
    known[1:] = (np.diff(words.hash[order]) == 0) & (np.diff(of_word[order]) == 0)
    rows = np.zeros((len(first), N_FEATURES), np.float32)
    rows[:, :width] = shares.reshape(-1, width) / length[:, None]
    rows[:, width] = np.add.reduceat(words.end - words.begin, first) / count / 10
    rows[:, width + 1] = np.add.reduceat(again, first, dtype=np.int64) / count
    rows[:, width + 2] = np.add.reduceat(known, first, dtype=np.int64) / count
    rows[:, width + 3] = count / PASSAGE_WORDS
    filled = np.repeat(in_row > 0, sizes)
    features[filled], counts[filled] = rows, count
    return Passages(features, sizes, counts, numbers)


class AttentionModel:
    """Gated attention over passages: weights from tanh(hV) * sigmoid(hU), then a linear score."""

    def __init__(self, passages: Passages, labels: np.ndarray, width: int = 16, epochs: int = 10) -> None:
        self.mean, self.scale = passages.features.mean(axis=0), passages.features.std(axis=0) + 0.02
        random = np.random.default_rng(0)
        shape = {"code": (N_FEATURES, width), "code_bias": (width,), "V": (width, 8), "U": (width, 8),
                 "gate": (8,), "out": (width,), "bias": (1,)}
        self.weights = {k: random.standard_normal(s) * 0.3 * (len(s) > 1 or k in ("gate", "out")) for k, s in shape.items()}
        self.weights["words"] = np.zeros((1 << VECTOR_BITS, width))
        if 0 < labels.mean() < 1:
            weigh = balance(labels)

            def gradients(weights: dict, chosen: np.ndarray) -> dict:
                return self._gradients(weights, passages.of(chosen), labels[chosen], weigh[chosen])

            # Few labels are gone through more often, for 150 steps at least.
            epochs = max(epochs, -(-150 // -(-len(labels) // 256)))
            self.weights = descend(self.weights, gradients, len(labels), epochs, 256, 0.01)
        else:
            self.weights = {k: np.zeros_like(v) for k, v in self.weights.items()}

    def _forward(self, w: dict, passages: Passages) -> tuple:
        x = np.clip((passages.features - self.mean) / self.scale, -8, 8)
        sizes = passages.sizes
        first = np.cumsum(sizes) - sizes
        h = np.tanh(x @ w["code"] + w["code_bias"] + passages.mean_of(w["words"]))
        t, s = np.tanh(h @ w["V"]), sigmoid(h @ w["U"])
        e = (t * s) @ w["gate"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, first), sizes))
        a = e / np.repeat(np.add.reduceat(e, first), sizes)
        z = np.add.reduceat(a[:, None] * h, first)
        return x, h, t, s, a, z, sigmoid(z @ w["out"] + w["bias"][0])

    def _gradients(self, w: dict, passages: Passages, labels: np.ndarray, weigh: np.ndarray) -> dict:
        x, h, t, s, a, z, y = self._forward(w, passages)
        sizes = passages.sizes
        first = np.cumsum(sizes) - sizes
        dy = weigh * (y - labels) / len(labels)
        dz = np.repeat(dy[:, None] * w["out"], sizes, axis=0)
        da = (dz * h).sum(axis=1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, first), sizes))
        dt, ds = de[:, None] * w["gate"] * s * (1 - t * t), de[:, None] * w["gate"] * t * s * (1 - s)
        dh = (dz * a[:, None] + dt @ w["V"].T + ds @ w["U"].T) * (1 - h * h)
        decay = lambda k: 1e-4 * w[k]
        each = np.repeat(dh / np.maximum(passages.counts, 1)[:, None], passages.counts, axis=0)
        words = np.stack([np.bincount(passages.words, d, 1 << VECTOR_BITS) for d in each.T], axis=1)
        return {"code": x.T @ dh + decay("code"), "code_bias": dh.sum(axis=0), "V": h.T @ dt + decay("V"),
                "U": h.T @ ds + decay("U"), "gate": (t * s).T @ de + decay("gate"), "out": z.T @ dy + decay("out"),
                "bias": dy.sum(keepdims=True), "words": words + decay("words")}

    def score(self, passages: Passages) -> np.ndarray:
        return self._forward(self.weights, passages)[-1]


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", max_labelled: int = 5_000) -> AttentionModel:
    """Learn from at most ``max_labelled`` labelled documents; their passages are encoded on Spark."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            passages = encode_passages(batch.column("text"))
            each = [passages.of(np.array([i])) for i in range(len(batch))]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "label": batch.column("label"),
                **{c: pa.array([getattr(p, c).tobytes() for p in each], pa.binary()) for c in Passages._fields}})

    sample = (labelled_texts(docs, labels, label, max_labelled)
              .mapInArrow(encode, "doc_id long, label int, features binary, sizes binary, counts binary, words binary")
              .toArrow().sort_by("doc_id"))
    if not len(sample):
        return AttentionModel(encode_passages(pa.array([""])), np.zeros(1))
    column = lambda name, kind: np.frombuffer(b"".join(sample[name].to_pylist()), kind)
    return AttentionModel(Passages(column("features", np.float32).reshape(-1, N_FEATURES), column("sizes", np.int64),
                                   column("counts", np.int64), column("words", np.uint16)),
                          np.array(sample["label"].to_pylist(), float))


def score_quality(docs: DataFrame, model: AttentionModel, threshold: float = 0.3) -> DataFrame:
    """Add to every ``doc_id`` its ``held_out`` mark, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    Whole texts are read. Null and empty texts get the score of one empty passage; equal texts
    get equal scores. A model without labels of both kinds scores everything 0.5.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(encode_passages(batch.column("text"))))], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), text_or_empty("text").alias("text"))
            .mapInArrow(score, "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a classifier trained on ``labels`` accepts, with all their columns."""
    with short_batches(docs.sparkSession):
        poor = land(score_quality(docs, train_quality(docs, labels)).where("predicted = 0").select("doc_id").distinct(), "poor_documents")
    return with_ids(docs, poor, "left_anti").select(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    docs = read_table(spark, root, "documents")
    return score_quality(docs, train_quality(docs, read_table(spark, root, "labels")))
