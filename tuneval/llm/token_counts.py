"""Token counts of documents that are kept current while the documents are edited.

Each document has a segment tree. A leaf is a stretch of text that begins and ends where the
tokenizer always starts a new token, with its number of tokens; inner nodes hold sums. An edit
re-encodes only the leaves that it touches, and a neighbour where the edit removes the safe
boundary between them, and then updates the sums above. Trees are stored as columns beside the
text, so later edits go on from there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneval.llm.encoder import Encoder, default_folder, load_encoder
from tuneval.llm.tables import small_batches, text_or_empty

#: An edit replaces the characters from ``start`` up to ``stop`` by ``text``.
EDITS = "array<struct<start: int, stop: int, text: string>>"
TREES = "doc_id long, text string, leaf_chars array<int>, leaf_tokens array<int>, n_tokens long"
SAFE_START = re.compile(r" \S")


class SumTree:
    """Sums over an array, with changes and searches by running total in logarithmic time."""

    def __init__(self, values: list[int]) -> None:
        self.leaves = 1 << max(0, len(values) - 1).bit_length()
        level = np.zeros(self.leaves, np.int64)
        level[:len(values)] = values
        levels = [level]
        while len(level) > 1:
            level = level[::2] + level[1::2]
            levels.append(level)
        self.sums = [0, *np.concatenate(levels[::-1]).tolist()]

    def total(self) -> int:
        return self.sums[1]

    def set(self, i: int, value: int) -> None:
        node = i + self.leaves
        change = value - self.sums[node]
        while node:
            self.sums[node] += change
            node >>= 1

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds ``position``, and the sum before it."""
        node, before = 1, 0
        while node < self.leaves:
            node *= 2
            if position - before >= self.sums[node]:
                before += self.sums[node]
                node += 1
        return node - self.leaves, before


class CountedText:
    """A text in leaves with their token counts."""

    def __init__(self, encoder: Encoder, leaves: list[str], tokens: list[int]) -> None:
        self.encoder, self.texts = encoder, leaves
        self.tokens, self.chars = SumTree(tokens), SumTree([len(t) for t in leaves])
        self.encoded = 0

    @staticmethod
    def cut(encoder: Encoder, text: str, words: int = 64) -> tuple[list[int], list[int]]:
        """Characters and tokens of each leaf of a new text; a leaf has ``words`` words."""
        parts, counts = encoder.counts(text)
        chars = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
        chars[0] -= 1
        at = np.arange(0, len(parts), words)
        return np.add.reduceat(chars, at).tolist(), np.add.reduceat(counts, at).tolist()

    def edit(self, start: int, stop: int, text: str) -> None:
        """Replace a range of characters, cut to the text's bounds, and count again around it."""
        size = self.chars.total()
        start = min(max(start, 0), size)
        stop = min(max(stop, start), size)
        last_leaf = len(self.texts) - 1
        a, before = self.chars.find(start)
        b, _ = self.chars.find(stop)
        a, b = min(a, last_leaf), min(b, last_leaf)
        before = before if a < last_leaf or not self.texts[a] else size - len(self.texts[a])
        region = "".join(self.texts[a:b + 1])
        region = region[:start - before] + text + region[stop - before:]
        while a > 0 and not SAFE_START.match(region):
            a -= 1
            region = self.texts[a] + region
        while b < last_leaf and (not region or region[-1].isspace()):
            b += 1
            region += self.texts[b]
        self.encoded += len(region)
        for i in range(a, b + 1):
            self.texts[i] = region if i == a else ""
            self.chars.set(i, len(self.texts[i]))
            self.tokens.set(i, self.encoder.count(region) if i == a and region else 0)


def leaf_texts(text: str, chars: list[int]) -> list[str]:
    ends = np.cumsum(chars).tolist()
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def build_trees(docs: DataFrame, tokenizer_dir: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Count the tokens of each document: ``doc_id``, ``text``, its leaves and ``n_tokens``.

    A null text counts as empty and has no tokens. Columns named in ``keep`` go along.
    """
    folder = tokenizer_dir or default_folder()
    source = docs.select("doc_id", text_or_empty("text").alias("text"), *keep)
    kept = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[2:])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(folder)
        for batch in small_batches(batches):
            trees = [CountedText.cut(encoder, text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([t[0] for t in trees], pa.list_(pa.int32())),
                 pa.array([t[1] for t in trees], pa.list_(pa.int32())),
                 pa.array([sum(t[1]) for t in trees], pa.int64()), *batch.columns[2:]],
                ["doc_id", "text", "leaf_chars", "leaf_tokens", "n_tokens", *keep])

    return source.mapInArrow(build, TREES + kept)


def edit_documents(trees: DataFrame, edits: str = "edits", tokenizer_dir: str | None = None) -> DataFrame:
    """Apply each document's edits in order and bring its counts up to date.

    ``edits`` names a column of type ``EDITS``; each edit sees the text that the one before left.
    Returns the columns of ``build_trees`` for the new texts, with ``tokens_before`` and
    ``encoded_chars``, the characters that had to be encoded again. Ranges outside the text are
    cut to it; null edits are skipped, and null fields mean 0 and an empty text.
    """
    folder = tokenizer_dir or default_folder()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(folder)
        for batch in small_batches(batches):
            rows = []
            for row in batch.to_pylist():
                counted = CountedText(encoder, leaf_texts(row["text"], row["leaf_chars"]), row["leaf_tokens"])
                for e in filter(None, row["changes"] or []):
                    counted.edit(e["start"] or 0, e["stop"] or 0, e["text"] or "")
                leaves = [i for i, t in enumerate(counted.texts) if t] or [0]
                tokens = counted.tokens.sums[counted.tokens.leaves:]
                rows.append({"doc_id": row["doc_id"], "text": "".join(counted.texts),
                             "leaf_chars": [len(counted.texts[i]) for i in leaves],
                             "leaf_tokens": [tokens[i] for i in leaves],
                             "n_tokens": counted.tokens.total(), "tokens_before": row["n_tokens"],
                             "encoded_chars": counted.encoded})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("leaf_chars", pa.list_(pa.int32())),
                        ("leaf_tokens", pa.list_(pa.int32())), ("n_tokens", pa.int64()),
                        ("tokens_before", pa.int64()), ("encoded_chars", pa.int64())])
    return (trees.select("doc_id", "text", "leaf_chars", "leaf_tokens", "n_tokens",
                         F.col(edits).cast(EDITS).alias("changes"))
            .mapInArrow(apply, TREES + ", tokens_before long, encoded_chars long"))
