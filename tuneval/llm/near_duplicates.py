"""Documents that share most of their word n-grams: an exact Jaccard join with adaptive prefixes.

The n-grams of all documents have one order, in which frequent ones come last. Two documents can
only be similar if they share an n-gram among the first few of each, their prefixes. Where these
hold frequent n-grams, many documents would be compared for nothing; there the prefix is longer, and
correspondingly more shared n-grams are asked for. The right length follows from the estimated
number of candidates.

Documents with equal sets count as one. To find groups, not every pair of a group is needed: at
first each document is compared only with one document of each list that it is in: the one with the
fewest rare n-grams of its own, which is the most like all others. Then pairs are formed between
documents that these links have not yet joined, where the n-grams before the shared one leave
enough to share. No link between different groups is lost, and large groups of near copies cost a few
comparisons per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneval.llm.components import components
from tuneval.llm.tables import land, read_table, short_batches, small_batches, text_or_empty, with_ids
from tuneval.llm.words import mixed, split_words, window_hashes

BIN_BITS, MOST_SHARED = 18, 4
SETS = ("doc_id long, n_shingles long, key_a long, key_b long, shared int, sketch binary, prefix array<long>")


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` words of each text, and where those of each text begin and end.

    A text with fewer words has one n-gram of all its words; one without words has none.
    """
    words = split_words(texts, lower=True)
    hashes, at = window_hashes(words, n)
    row = words.row[at]
    count = np.bincount(words.row, minlength=len(texts))
    short = np.flatnonzero((count > 0) & (count < n))
    if len(short):
        first = np.cumsum(count) - count
        whole = [mixed(np.array([hash(tuple(words.hash[first[i]:first[i] + count[i]].tolist()))]).view(np.uint64)) for i in short]
        row, hashes = np.append(row, short), np.append(hashes, np.concatenate(whole))
        order = np.argsort(row, kind="stable")
        row, hashes = row[order], hashes[order]
    return hashes, np.searchsorted(row, np.arange(len(texts) + 1))


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def sketch(values: np.ndarray) -> bytes:
    """For each of 512 or more bits, as many as there are values: whether an odd number falls there."""
    bits = max(512, 1 << (len(values) - 1).bit_length()) if len(values) else 512
    counts = np.bincount((values & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(bool), bitorder="little").tobytes()


def least_difference(one: bytes, two: bytes) -> int:
    """At least so many values are in only one of two sketched sets."""
    a, b = sorted((one, two), key=len)
    x, y, bits = int.from_bytes(a, "little"), int.from_bytes(b, "little"), 8 * len(b)
    while bits > 8 * len(a):  # halves of a sketch add up to the sketch of half the bits
        bits //= 2
        y = (y >> bits) ^ (y & ((1 << bits) - 1))
    return (x ^ y).bit_count()


def bin_counts(texts: DataFrame, n: int) -> np.ndarray:
    """How many n-grams of all documents fall into each of a fixed number of hash bins."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BIN_BITS, np.int64)
        for batch in small_batches(batches):
            hashes, _ = shingles(batch.column("text"), n)
            total += np.bincount((hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64), minlength=len(total))
        found = np.flatnonzero(total)
        for at in range(0, len(found), 10_000):
            part = found[at:at + 10_000]
            yield pa.RecordBatch.from_pydict({"bin": part, "n": total[part]})

    rows = texts.select("text").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << BIN_BITS, np.int64)
    counts[rows["bin"].to_numpy()] = rows["n"].to_numpy()
    return counts


class Prefixes:
    """Chooses each document's prefix from what the bins say about the frequency of n-grams.

    Most n-grams are rare, so a bin that is fuller than chance explains holds a frequent one.
    """

    def __init__(self, counts: np.ndarray, percent: int) -> None:
        usual = np.median(counts)
        excess = counts - usual
        self.others = np.where(excess > 6 * np.sqrt(usual + 1), excess, 0).astype(np.float32)
        self.level = np.minimum(np.ceil(np.log2(self.others + 1)), 63).astype(np.uint64) << np.uint64(58)
        self.percent = percent

    def ordered(self, hashes: np.ndarray) -> np.ndarray:
        """Keys of n-grams that sort by frequency, then by hash."""
        return np.sort(self.level[hashes >> np.uint64(64 - BIN_BITS)] | (hashes >> np.uint64(6)))

    def choose(self, hashes: np.ndarray) -> tuple[int, np.ndarray]:
        """How many n-grams of the prefix a similar document must share, and the prefix."""
        keys = self.ordered(hashes)
        overlap = -(-self.percent * len(keys) // 100)
        most = min(MOST_SHARED, overlap)
        shortest = len(keys) - overlap + 1
        bins = ((keys[:shortest + most - 1] << np.uint64(6)) >> np.uint64(64 - BIN_BITS)).astype(np.int64)
        met = np.cumsum(self.others[bins])[shortest - 1:]
        # Each of the documents met must be met in `shared` lists to be compared; comparing costs more.
        shared = np.arange(1, most + 1)
        best = int(np.argmin(met + 20 * met / shared + shared))
        return best + 1, keys[:shortest + best]


def shingle_sets(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Each document's number of n-grams, a key of its set, a sketch of it and its prefix."""
    prefixes = Prefixes(bin_counts(texts, n), percent)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, at = shingles(batch.column("text"), n)
            rows = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                own = distinct_sorted(hashes[a:b])
                shared, prefix = prefixes.choose(own) if len(own) else (1, own)
                keys = [np.array([mixed(own ^ np.uint64(k)).sum()], np.uint64).view(np.int64)[0] for k in (1, 2)]
                rows.append((doc_id, len(own), *keys, shared, sketch(own), prefix.view(np.int64)))
            ids, sizes, a, b, shared, sketches, lists = zip(*rows)
            ends = np.append(0, np.cumsum([len(x) for x in lists])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(a), pa.array(b), pa.array(shared, pa.int32()),
                 pa.array(sketches), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(lists)))],
                ["doc_id", "n_shingles", "key_a", "key_b", "shared", "sketch", "prefix"])

    return texts.mapInArrow(encode, SETS)


def similar(pairs: DataFrame, sets: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets have the wanted similarity.

    The bits in which two sketches differ bound the difference of the sets from below. What passes is
    compared in full; only those documents are read again.
    """
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist())
            apart = np.array([least_difference(*p) for p in pairs], np.int64)
            size_a, size_b = (batch.column(c).to_numpy() for c in ("size_a", "size_b"))
            least = np.maximum(apart, np.abs(size_a - size_b))
            # The sets share half of what their sizes exceed the difference by.
            fit = 100 * (size_a + size_b - least) >= percent * (size_a + size_b + least)
            yield batch.select(["a", "b"]).filter(pa.array(fit))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fit = []
            for one, two in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()):
                x, y = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                fit.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(fit, pa.bool_()))

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, at = shingles(batch.column("text"), n)
            own = [distinct_sorted(hashes[a:b]).tobytes() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "shingles": pa.array(own, pa.binary())})

    facts = sets.select("doc_id", F.col("n_shingles").alias("size"), "sketch")
    of = lambda table, side: table.select(*(F.col(c).alias(side if c == "doc_id" else f"{c}_{side}") for c in table.columns))
    left = land(pairs.join(of(facts, "a"), "a").join(of(facts, "b"), "b").mapInArrow(possible, "a long, b long"), "possible_pairs")
    needed = land(left.select("a").union(left.select("b")).distinct().withColumnRenamed("a", "doc_id"), "compared_documents")
    whole = land(with_ids(texts, needed).mapInArrow(read_sets, "doc_id long, shingles binary")
                 .withColumnRenamed("shingles", "set").dropDuplicates(["doc_id"]), "compared_sets")
    return left.join(of(whole, "a"), "a").join(of(whole, "b"), "b").mapInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. Returns a row
    for each row of ``docs``: ``doc_id``, ``n_shingles`` (distinct n-grams) and ``component_id``, the
    smallest doc_id that similar documents lead to. Null and blank texts have no n-grams and are
    similar to nothing, not even to each other. A text with fewer than ``n`` words has one n-gram.
    The ids must not be null; rows that repeat an id and its text are in the same group.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    sets = land(shingle_sets(texts, n, percent), "shingle_sets")
    keys = ["key_a", "key_b", "n_shingles"]
    first = sets.where("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    equal = land(sets.select("doc_id", *keys).join(first, keys).where("doc_id > first").select("doc_id", "first"), "equal_sets")

    postings = (sets.join(equal, "doc_id", "left_anti").where("n_shingles > 0")
                .select("doc_id", "n_shingles", "shared", F.posexplode("prefix").alias("place", "shingle")))
    lists = (postings.groupBy("shingle").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                             F.min_by("doc_id", "place").alias("centre"))
             .where("low < high").select("shingle", "centre"))
    shared = land(postings.join(lists, "shingle"), "shared_shingles")

    stars = (shared.where("doc_id != centre")
             .select(F.greatest("doc_id", "centre").alias("a"), F.least("doc_id", "centre").alias("b")).distinct())
    links = land(similar(stars, sets, texts, n, percent), "star_links")
    joined = components(links)
    member = (shared.drop("centre").join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    split = member.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    member = land(member.join(split, "shingle"), "split_lists")
    side = lambda s: member.select("shingle", *(F.col(c).alias(f"{c}_{s}") for c in ("doc_id", "n_shingles", "shared", "component", "place")))
    # Similar sets share percent / (100 + percent) of their sizes' sum, so the first of the shared n-grams,
    # as many as are asked for, have at least that many from there on in both.
    asked = F.least("shared_a", "shared_b")
    enough = lambda s: ((100 + percent) * (F.col(f"n_shingles_{s}") - F.col(f"place_{s}") + asked - 1)
                        >= percent * (F.col("n_shingles_a") + F.col("n_shingles_b")))
    across = (side("a").join(side("b"), "shingle").where((F.col("component_a") < F.col("component_b")) & enough("a") & enough("b"))
              .groupBy(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
              .agg(F.count("*").alias("met"), F.min(asked).alias("asked")).where("met >= asked").select("a", "b"))
    more = similar(across, sets, texts, n, percent)
    # The stars found so far connect what the links do, so few rounds are left.
    stars = joined.select(F.col("id").alias("a"), F.col("component").alias("b"))
    groups = components(stars.union(more).union(equal.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))
    return (sets.select("doc_id", "n_shingles").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those whose group has a document with a smaller id."""
    with short_batches(docs.sparkSession):
        gone = land(near_copies(docs, n, percent).where("component_id < doc_id").select("doc_id").distinct(), "near_copies")
    return with_ids(docs, gone, "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return near_copies(read_table(spark, root, "documents"), n=4, percent=85)
