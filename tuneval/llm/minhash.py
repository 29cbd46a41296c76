"""Near copies of documents, found in hash tables whose keys pair up a few minhashes.

Two documents are compared where they have the same key in one of many tables. Instead of new
minhashes for each table, a document has two small collections of short minhash groups, and each pair
of groups, one from each collection, is the key of a table. So 100 tables of six minhashes need 60
minhashes, not 600. Two documents share a key exactly if they share a group in both collections; at a
similarity of 0.85, all but one of 6,000 pairs do. Candidates are confirmed on their full sets.

In a table, each document is first compared with a single one of those that have its key. Different
tables choose different ones, so that large groups of near copies are joined by a few comparisons per
document; then only documents that are not yet joined are paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneval.llm.components import components
from tuneval.llm.near_duplicates import distinct_sorted, shingles, similar, sketch
from tuneval.llm.tables import land, read_table, small_batches, text_or_empty, with_ids
from tuneval.llm.words import mixed

SIGNED = "doc_id long, n_shingles long, key_a long, key_b long, sketch binary, parity array<long>, bits long, one array<long>, two array<long>"
MOST_BITS = 60
PARITY_BITS = 512


def most_apart(percent: int, bits: int) -> int:
    """In how many of ``bits`` minhashes the last bits may differ before two documents count as dissimilar.

    They differ in half of the minhashes that differ; six standard deviations more are allowed.
    """
    share = (1 - percent / 100) / 2
    return round(bits * share + 6 * (bits * share * (1 - share)) ** 0.5)


def minhashes(hashes: np.ndarray, at: np.ndarray, count: int) -> np.ndarray:
    """For each set, the least value of each of ``count`` hash functions; ``at`` tells where sets begin and end."""
    full = np.flatnonzero(at[1:] > at[:-1])
    out = np.zeros((count, len(at) - 1), np.uint64)
    factors = mixed(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    for i in range(count if len(full) else 0):
        # The sets lie one after another, so each ends where the next that isn't empty begins.
        out[i, full] = np.minimum.reduceat(hashes * factors[i], at[full])
    return out


def groups(values: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each ``rows`` minhashes in turn: an array with a row per document."""
    out = np.zeros((len(values) // rows, values.shape[1]), np.uint64)
    for i in range(rows):
        out = mixed(out ^ values[i::rows]) + np.uint64(i + 1)
    return out.T


def parity(values: np.ndarray) -> np.ndarray:
    """For each of 512 bits, whether an odd number of values falls there; sets differ by as many values as bits at least."""
    odd = np.bincount((values & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def signed(texts: DataFrame, n: int, side: int, rows: int) -> DataFrame:
    """Each document's set size, a key of its set, a sketch of it, and two collections of ``side`` minhash groups."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, at = shingles(batch.column("text"), n)
            values = minhashes(hashes, at, 2 * side * rows)
            halves = groups(values[:side * rows], rows), groups(values[side * rows:], rows)
            last = (mixed(values[:MOST_BITS]) & np.uint64(1)) << np.arange(len(values[:MOST_BITS]), dtype=np.uint64)[:, None]
            own = [distinct_sorted(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
            keys = [np.array([mixed(s ^ np.uint64(k)).sum() for s in own], np.uint64).view(np.int64) for k in (1, 2)]
            odd, *lists = [pa.ListArray.from_arrays(pa.array(np.arange(0, h.size + 1, h.shape[1], dtype=np.int32)),
                                                    pa.array(np.ascontiguousarray(h).reshape(-1).view(np.int64)))
                           for h in (np.stack([parity(s) for s in own]), *halves)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in own], pa.int64()), *map(pa.array, keys), pa.array(map(sketch, own), pa.binary()),
                 odd, pa.array(np.bitwise_or.reduce(last, axis=0).view(np.int64)), *lists],
                ["doc_id", "n_shingles", "key_a", "key_b", "sketch", "parity", "bits", "one", "two"])

    return texts.mapInArrow(encode, SIGNED)


def minhash_groups(docs: DataFrame, n: int = 5, percent: int = 80, side: int = 10, rows: int = 3) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    ``side`` groups of ``rows`` minhashes in each of two collections make ``side ** 2`` tables. A pair
    of similarity ``s`` is missed with a chance of about ``2 * (1 - s ** rows) ** side``: 0.00015 at
    0.85 and 0.0015 at 0.8. Pairs that are found are always right.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. Returns a row
    for each row of ``docs``: ``doc_id``, ``n_shingles`` (distinct n-grams), ``component_id`` (the
    smallest doc_id that similar documents lead to) and ``kept``, true where that is the document's own.
    Null and blank texts have no n-grams and are similar to nothing; a text with fewer than ``n`` words
    has one n-gram. The ids must not be null; rows that repeat an id and its text are in the same group.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    sets = land(signed(texts, n, side, rows), "minhashes")
    keys = ["key_a", "key_b", "n_shingles"]
    # Documents with equal sets count as one; each group of them is one row, joined where its members are.
    first = land(sets.where("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                 .where("n > 1").drop("n"), "repeated_sets")
    few = first.count() <= 1_000_000
    equal = land(sets.select("doc_id", *keys).join(F.broadcast(first) if few else first, keys).where("doc_id > first")
                 .select("doc_id", "first"), "equal_sets")

    single = with_ids(sets.where("n_shingles > 0").select("doc_id", "n_shingles", "bits", "one", "two"), equal.select("doc_id"), "left_anti")
    tables = (single.select("doc_id", "n_shingles", "bits", "two", F.posexplode("one").alias("i", "u"))
              .select("doc_id", "n_shingles", "bits", "i", "u", F.posexplode("two").alias("j", "v"))
              .select("doc_id", "n_shingles", "bits", F.xxhash64("i", "u", "j", "v").alias("key")))
    shared = (tables.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
              .select("key", F.when(F.col("key") % 2 == 0, F.col("low")).otherwise(F.col("high")).alias("centre")))
    member = land(tables.join(shared, "key"), "shared_keys")
    stars = (member.where("doc_id != centre")
             .select(F.greatest("doc_id", "centre").alias("a"), F.least("doc_id", "centre").alias("b")).distinct())
    joined = components(land(similar(stars, sets, texts, n, percent), "star_links"))

    now = (member.drop("centre").join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left")
           .withColumn("component", F.coalesce("component", "doc_id")))
    split = now.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    blocks = [f"parity_{i}" for i in range(PARITY_BITS // 64)]
    odd = sets.select("doc_id", *(F.col("parity")[i].alias(c) for i, c in enumerate(blocks))).dropDuplicates(["doc_id"])
    apart = land(now.join(split, "key").join(odd, "doc_id"), "split_keys")
    one_of = lambda s: apart.select("key", *(F.col(c).alias(f"{c}_{s}") for c in ("doc_id", "n_shingles", "bits", "component", *blocks)))
    alike = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b"))) <= most_apart(percent, min(MOST_BITS, 2 * side * rows))
    sizes = 100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b")
    # Sets that share enough differ in at most this many values, however the chances of minhashes fall.
    differ = reduce(add, (F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in blocks))
    close = (100 + percent) * differ <= (100 - percent) * (F.col("n_shingles_a") + F.col("n_shingles_b"))
    across = (one_of("a").join(one_of("b"), "key").where((F.col("component_a") < F.col("component_b")) & sizes & alike & close)
              .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct())
    more = similar(across, sets, texts, n, percent)
    links = (joined.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more)
             .union(equal.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))
    return (sets.select("doc_id", "n_shingles").join(components(links).withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of five words, and the one to keep of each."""
    return minhash_groups(read_table(spark, root, "documents"), percent=85)
