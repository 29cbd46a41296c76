"""Exact copies of documents, found with counting quotient filters.

Each partition of the corpus counts the 64-bit fingerprints of its texts in a counting quotient
filter: the upper half of a fingerprint (its quotient) names a run, the lower half (its
remainder) is stored there in order, with a count. Filters of different partitions merge without
loss, since merging sorted remainders and adding their counts gives the filter of the union.
Only texts whose fingerprint was counted more than once are compared byte by byte; all others
are unique without being moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneval.llm.tables import land, read_table, text_or_empty, with_ids

REMAINDER_BITS = np.uint64(32)
FILTER_SCHEMA = "shard int, quotients binary, runs binary, remainders binary, counts binary"


class QuotientFilter(NamedTuple):
    """Runs of sorted remainders: run i belongs to ``quotients[i]`` and has ``runs[i]`` entries."""

    quotients: np.ndarray
    runs: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray) -> QuotientFilter:
        """The filter of fingerprints that may repeat, each counted ``counts`` times."""
        order = np.argsort(fingerprints, kind="stable")
        values, first = np.unique(fingerprints[order], return_index=True)
        totals = np.add.reduceat(counts[order], first) if len(first) else counts
        quotients, runs = np.unique(values >> REMAINDER_BITS, return_counts=True)
        return cls(quotients.astype(np.uint32), runs.astype(np.uint32),
                   values.astype(np.uint32), totals.astype(np.int64))

    def fingerprints(self) -> np.ndarray:
        upper = np.repeat(self.quotients.astype(np.uint64), self.runs)
        return (upper << REMAINDER_BITS) | self.remainders.astype(np.uint64)

    def shards(self, bits: int) -> Iterator[tuple[int, QuotientFilter]]:
        """Cut the filter by the first ``bits`` bits of the quotient."""
        shard = self.quotients.astype(np.int64) >> (32 - bits)
        names, first = np.unique(shard, return_index=True)
        ends = np.append(first[1:], len(shard))
        entry = np.append(0, np.cumsum(self.runs, dtype=np.int64))
        for name, a, b in zip(names.tolist(), first, ends):
            part = slice(entry[a], entry[b])
            yield name, QuotientFilter(self.quotients[a:b], self.runs[a:b],
                                       self.remainders[part], self.counts[part])

    @classmethod
    def merged(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        return cls.of(np.concatenate([f.fingerprints() for f in filters]),
                      np.concatenate([f.counts for f in filters]))


def repeated_fingerprints(prints: DataFrame, per_shard: int = 4_000_000) -> DataFrame:
    """Values of the long column ``fingerprint`` that occur more than once, with their counts.

    Shards hold about ``per_shard`` fingerprints, so the largest merge stays the same size
    however many documents there are. A value with many copies is one entry in each filter.
    """
    bits = max(0, (prints.count() // per_shard).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [b.column(0).to_numpy(zero_copy_only=False) for b in batches]
        if not columns:
            return
        values = np.concatenate(columns).view(np.uint64)
        local = QuotientFilter.of(values, np.ones(len(values), np.int64))
        for shard, part in local.shards(bits):
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()),
                **{k: pa.array([v.tobytes()], pa.binary()) for k, v in part._asdict().items()}})

    def merge(table: pa.Table) -> pa.Table:
        kinds = {"quotients": np.uint32, "runs": np.uint32, "remainders": np.uint32, "counts": np.int64}
        whole = QuotientFilter.merged([
            QuotientFilter(*(np.frombuffer(row[k], dtype=t) for k, t in kinds.items()))
            for row in table.to_pylist()])
        many = whole.counts > 1
        return pa.table({"fingerprint": whole.fingerprints()[many].view(np.int64), "n": whole.counts[many]})

    return (prints.select("fingerprint").mapInArrow(build, FILTER_SCHEMA)
            .groupBy("shard").applyInArrow(merge, "fingerprint long, n long"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """Find documents with equal texts; the one with the largest doc_id stays.

    Returns a row for each row of ``docs``: ``doc_id``, ``keep_id`` (the document that stays),
    ``group_size`` (rows with this text), ``kept`` and ``text_sha256``. A null text counts as
    empty. A row that repeats another in text and doc_id is counted in the group, and both are
    marked kept. A null doc_id stays only where no other document has the text. Other columns are
    ignored; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    prints = texts.withColumn("fingerprint", F.xxhash64("text"))
    repeated = land(repeated_fingerprints(prints), "repeated_fingerprints")
    # Comparing whole texts: grouping by the text itself merges copies before they are moved.
    groups = (prints.join(repeated, "fingerprint", "left_semi")
              .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return (texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
            .join(groups, "text_sha256", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
                    "text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    gone = land(exact_copies(docs).where("not kept").select("doc_id").distinct(), "exact_copies")
    return with_ids(docs, gone, "left_anti").select(*docs.columns)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    return exact_copies(read_table(spark, root, "documents"))
