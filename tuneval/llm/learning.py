"""What the trained classifiers share: their labelled sample and gradient descent."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneval.llm.tables import held_out, text_or_empty


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Texts and labels (0 or 1) of at most ``max_rows`` documents outside the held-out fold.

    The rows are the first in an order by hash of the id, the same in every run.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where((~held_out()) & F.col("label").isin(0, 1))
              .orderBy(F.xxhash64("doc_id"), "label").limit(max_rows))
    # At most max_rows pairs of numbers, so every executor can have them.
    return docs.select("doc_id", text_or_empty("text").alias("text")).join(F.broadcast(chosen), "doc_id")


def descend(weights: dict[str, np.ndarray], gradients: Callable[[dict, np.ndarray], dict], n: int,
            epochs: int, batch: int, rate: float, seed: int = 1) -> dict[str, np.ndarray]:
    """Minimise a loss with Adam over seeded batches of the indices 0 to ``n`` - 1."""
    random = np.random.default_rng(seed)
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    step = 0
    for epoch in range(epochs):
        order = random.permutation(n)
        for at in range(0, n, batch):
            step += 1
            for k, g in gradients(weights, np.sort(order[at:at + batch])).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                now = rate * (1 - epoch / epochs) * first[k] / (1 - 0.9 ** step)
                weights[k] = weights[k] - now / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def balance(labels: np.ndarray) -> np.ndarray:
    """Weights that give both classes the same total."""
    return np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))


def segments(sizes: np.ndarray, chosen: np.ndarray) -> Iterator[np.ndarray]:
    """The entries of the chosen groups, whose entries lie one group after another."""
    ends = np.cumsum(sizes)
    return np.concatenate([np.arange(ends[i] - sizes[i], ends[i]) for i in chosen]) if len(chosen) else np.zeros(0, int)
