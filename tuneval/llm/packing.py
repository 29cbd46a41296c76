"""Packing documents into token sequences of fixed length, best fit first.

Documents are encoded where they lie and cut into full windows and a rest. The rests are dealt
into bins of some thousands, and each bin is packed by itself: from the longest rest to the
shortest, each goes to the open window with the least space that still holds it. A segment tree
over remaining capacities finds that window.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneval.llm.encoder import default_folder, load_encoder
from tuneval.llm.tables import land, read_table, short_batches, small_batches, text_or_empty

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
END = b"\0\0\0\0"


class OpenWindows:
    """Windows that have space left, by remaining capacity, under a segment tree of the fullest."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, window: int, capacity: int) -> None:
        self.windows[capacity].append(window)
        self._change(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the tightest window with space for ``length``; returns it and its capacity."""
        node = length + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: everything below its parent is smaller or empty
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._change(capacity, -1)
        return self.windows[capacity].pop(), capacity

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The window of each piece and its offset there. Lengths are between 1 and ``size``."""
    windows, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    space, opened = OpenWindows(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = space.take(length)
        if found is None:
            found, opened = (opened, size), opened + 1
        window, capacity = found
        windows[i], offsets[i] = window, size - capacity
        if capacity > length:
            space.add(window, capacity - length)
    return windows, offsets


def encode_pieces(docs: DataFrame, size: int, folder: str, with_ids: bool) -> DataFrame:
    """Each document's ids and a closing 0, cut every ``size`` ids."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(folder)
        for batch in small_batches(batches):
            rows, pieces = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.ids(text) + END
                for start in range(0, len(ids), 4 * size):
                    piece = ids[start:start + 4 * size]
                    rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                    if with_ids:
                        pieces.append(np.frombuffer(piece, dtype="<i4"))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                ends = np.append(0, np.cumsum([len(p) for p in pieces])).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(pieces))))
            yield pa.RecordBatch.from_arrays(columns, names + ["ids"] * with_ids)

    return (docs.select("doc_id", text_or_empty("text").alias("text"))
            .mapInArrow(encode, PIECES + ", ids array<int>" * with_ids))


def pack_documents(docs: DataFrame, size: int = 1024, tokenizer_dir: str | None = None,
                   with_ids: bool = True, per_bin: int = 20_000) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Returns a row for each piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id``, ``offset`` in that sequence and, unless ``with_ids`` is false, the ``ids``.
    Every document ends with id 0, so a null or empty text is one piece of length 1. Repeated rows
    are packed as often as they occur. ``per_bin`` pieces are packed together, so memory and
    time of a task don't depend on the size of the corpus.
    """
    with short_batches(docs.sparkSession):
        pieces = land(encode_pieces(docs, size, tokenizer_dir or default_folder(), with_ids)
                      .withColumn("piece", F.monotonically_increasing_id()), "pieces")
    bins = pieces.count() // per_bin + 1
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("piece", "ascending")])
        windows, offsets = best_fit(table["length"].to_numpy(), size)
        first = table["bin"][0].as_py() << 32
        return (table.drop_columns(["bin"]).append_column("sequence_id", pa.array(windows + first))
                .append_column("offset", pa.array(offsets)))

    packed = (pieces.select(*columns, "piece", F.pmod(F.xxhash64("piece"), F.lit(bins)).alias("bin"))
              .groupBy("bin").applyInArrow(pack, PIECES + ", piece long, sequence_id long, offset long"))
    if with_ids:
        packed = packed.join(pieces.select("piece", "ids"), "piece")
    return packed.drop("piece")


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each part of each document lies in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, root, "documents"), with_ids=False)
