"""Phrases whose words occur together far more often than apart, over a whole corpus.

Only phrases with a minimum count matter, but nearly all runs of words in a corpus occur once or
twice. Misra-Gries summaries find what may be frequent without moving the rest: a task counts its runs
of words, then subtracts from every count its share of the threshold, and sends what is left to the
partitions of their hashes, where summaries are added up. A summary of mass m that subtracted e from
each count keeps at most m / (e + 1) of them, and all subtractions together stay below the threshold,
so every frequent run survives. Words come first, then pairs of surviving words, then
longer runs of surviving pairs. A last pass counts the survivors exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tuneval.llm.tables import land, read_table, small_batches, text_or_empty
from tuneval.llm.words import Words, mixed, split_words, text_bytes, window_hashes

MOST_WORDS = 5
# Characters that end a piece of text: . , ; : ! ? and the line breaks from line feed to carriage return.
ENDS_PIECE = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
SUMMARY = "shard int, lang string, words long, error long, hashes binary, counts binary"


def pieces(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of all texts in lower case, with a number for each piece in place of the row; and the rows."""
    data, at = text_bytes(texts)
    spaced = np.where(ENDS_PIECE[data], np.uint8(0x20), data)
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(spaced))
    words = split_words(plain, lower=True)
    piece = np.searchsorted(np.flatnonzero(ENDS_PIECE[data]), words.begin) + words.row
    return words._replace(row=piece), words.row


def language_seeds(langs: pa.Array) -> np.ndarray:
    """A number for each text's language, by which equal phrases of different languages get different hashes."""
    codes = langs.dictionary_encode()
    seeds = b"".join(hashlib.blake2b(s.encode(), digest_size=8).digest() for s in codes.dictionary.to_pylist())
    return np.frombuffer(seeds, np.uint64)[codes.indices.to_numpy()]


class Survivors:
    """A Bloom filter of the runs that may be frequent; all others but one in some hundred are certainly rare.

    The first bits of a hash name a block of 512 bits, the last ones three bits there. So the part of
    the filter that a range of hashes needs lies together.
    """

    def __init__(self, bits: np.ndarray) -> None:
        self.bits, self.blocks = bits, len(bits) // 64

    @staticmethod
    def places(hashes: np.ndarray, blocks: int) -> Iterator[np.ndarray]:
        block = (((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)).astype(np.int64) * 512
        for i in range(3):
            yield block + ((hashes >> np.uint64(9 * i)) & np.uint64(511)).astype(np.int64)

    def hold(self, hashes: np.ndarray) -> np.ndarray:
        held = np.ones(len(hashes), bool)
        for place in self.places(hashes, self.blocks):
            held &= (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
        return held


def runs(words: Words, seeds: np.ndarray, found: list[Survivors]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, hashes and first words of the runs that can be frequent by what earlier passes found.

    ``found`` holds the survivors among words, then among pairs, then among longer runs. Runs of all
    lengths that these cover are returned, or else of the next length (all lengths above two at once).
    """
    last = {0: 1, 1: 2, 2: MOST_WORDS, 3: MOST_WORDS}[len(found)]
    fit = np.ones(len(words.hash), bool)
    for n in range(1, last + 1):
        hashes, at = window_hashes(words, n)
        hashes = mixed(hashes ^ seeds[at])
        if n > 1:  # both runs that are shorter by one word must have survived
            both = fit[at] & fit[at + 1]
            hashes, at = hashes[both], at[both]
        if min(n, 3) <= len(found):
            kept = found[min(n, 3) - 1].hold(hashes)
            hashes, at = hashes[kept], at[kept]
        if len(found) == 3 or min(n, 3) > len(found):
            yield n, hashes, at
        fit = np.zeros(len(words.hash), bool)
        fit[at] = True


def added(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, with the sum of the counts of each."""
    if not len(hashes):
        return hashes, counts
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    return hashes[first], np.add.reduceat(counts, first)


def survivors(texts: DataFrame, found: list, least: int, most: int, shards: int) -> tuple[np.ndarray, DataFrame]:
    """A filter of the runs of the next length that may occur ``least`` times, and the summaries with word counts.

    ``most`` is at least the number of words. A summary is sent after 8 million runs, so tasks need the
    same memory whatever their input.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier = [Survivors(np.frombuffer(b.value, np.uint8)) for b in found]
        totals, waiting, mass = {}, [], 0

        def sent() -> Iterator[pa.RecordBatch]:
            hashes = np.concatenate(waiting)
            hashes, counts = added(hashes, np.ones(len(hashes), np.int64))
            error = (least - 1) * mass // most
            hashes, counts = hashes[counts > error], counts[counts > error] - error
            shard = ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
            ends = np.searchsorted(shard, np.arange(shards + 1))
            for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                if b > a or error:
                    yield pa.RecordBatch.from_pylist([{"shard": i, "lang": None, "words": 0, "error": error, "hashes": hashes[a:b].tobytes(),
                                                       "counts": counts[a:b].astype(np.uint32).tobytes()}], pa.schema(summary_fields))

        for batch in small_batches(batches, max_bytes=1 << 22):
            words, row = pieces(batch.column("text"))
            langs = batch.column("lang")
            for lang, n in zip(langs.to_pylist(), np.bincount(row, minlength=len(langs)).tolist()):
                totals[lang] = totals.get(lang, 0) + n
            new = [h for _, h, _ in runs(words, language_seeds(langs)[row], earlier)]
            waiting += new
            # Runs of one length are at most as many as words; each length has its own share of the threshold.
            mass += len(words.hash)
            if sum(map(len, waiting)) > 8_000_000:
                yield from sent()
                waiting, mass = [], 0
        if waiting:
            yield from sent()
        if totals:
            yield pa.RecordBatch.from_pylist([{"shard": -1, "lang": k, "words": n, "error": 0, "hashes": b"", "counts": b""}
                                              for k, n in totals.items()], pa.schema(summary_fields))

    def merge(table: pa.Table) -> pa.Table:
        hashes, counts = added(*(np.concatenate([np.frombuffer(x.as_buffer(), t) for x in table[c]])
                                 for c, t in (("hashes", np.uint64), ("counts", np.uint32))))
        likely = hashes[counts.astype(np.int64) + sum(table["error"].to_pylist()) >= least]
        return pa.table({"n": pa.array([len(likely)], pa.int64()), "hashes": pa.array([likely.tobytes()], pa.binary())})

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for column in batch.column("hashes"):
                places = list(Survivors.places(np.frombuffer(column.as_buffer(), np.uint64), blocks))
                if not len(places[0]):
                    continue
                start, end = (int(places[0][i]) // 512 + k for i, k in ((0, 0), (-1, 1)))
                held = np.zeros(512 * (end - start), bool)
                for place in places:
                    held[place - 512 * start] = True
                yield pa.RecordBatch.from_pydict({"start": [64 * start], "bits": [np.packbits(held, bitorder="little").tobytes()]})

    summary_fields = [("shard", pa.int32()), ("lang", pa.string()), ("words", pa.int64()), ("error", pa.int64()),
                      ("hashes", pa.binary()), ("counts", pa.binary())]
    summaries = land(texts.mapInArrow(summarise, SUMMARY), "phrase_summaries")
    likely = land(summaries.where("shard >= 0").groupBy("shard").applyInArrow(merge, "n long, hashes binary"), "likely_phrases")
    # Some 24 bits for each, up to 128 MB: beyond 40 million frequent runs, more rare ones are counted in vain.
    blocks = min(1 << 21, (likely.agg(F.sum("n")).first()[0] or 0) // 20 + 1)
    out = np.zeros(64 * blocks, np.uint8)
    for part in likely.select("hashes").mapInArrow(filtered, "start long, bits binary").collect():
        out[part["start"]:part["start"] + len(part["bits"])] |= np.frombuffer(part["bits"], np.uint8)
    return out, summaries


def frequent_runs(docs: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Runs of one to five words that occur ``least`` times in a language, and the words of each language.

    The first table has ``lang``, ``phrase`` (words joined by a space) and ``n``, the second ``lang``
    and ``words``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text_or_empty("text").alias("text"))
    # A word and the space after it have two bytes at least.
    most = (texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // 2 + 1
    found, words = [], None
    for _ in range(3):
        kept, summaries = survivors(texts, found, least, most, most // 8_000_000 + 1)
        found.append(spark.sparkContext.broadcast(kept.tobytes()))
        if words is None:
            words = summaries.where("shard < 0").groupBy("lang").agg(F.sum("words").alias("words"))
            most = words.agg(F.sum("words")).first()[0] or 1

    shards = most // 8_000_000 + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier = [Survivors(np.frombuffer(b.value, np.uint8)) for b in found]
        phrases: dict[int, tuple[str, bytes]] = {}
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in small_batches(batches, max_bytes=1 << 22):
            words, row = pieces(batch.column("text"))
            langs = batch.column("lang")
            for n, hashes, at in runs(words, language_seeds(langs)[row], earlier):
                distinct, first, times = np.unique(hashes, return_index=True, return_counts=True)
                waiting.append((distinct, times))
                for key, a in zip(distinct.tolist(), at[first].tolist()):
                    if key not in phrases:
                        phrases[key] = (langs[row[a]].as_py(), b" ".join(words.data[words.begin[i]:words.end[i]].tobytes() for i in range(a, a + n)))
            if len(phrases) > 1_000_000:
                yield from packed(phrases, waiting)
                phrases, waiting = {}, []
        yield from packed(phrases, waiting)

    def packed(phrases: dict, waiting: list) -> Iterator[pa.RecordBatch]:
        """Phrases and their counts by language and shard; phrases have no line breaks, which part them here."""
        if not phrases:
            return
        hashes, counts = added(*(np.concatenate(part) for part in zip(*waiting)))
        parts: dict[tuple[str, int], tuple[list, list]] = {}
        for key, shard, n in zip(hashes.tolist(), (((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).tolist(), counts.tolist()):
            lang, phrase = phrases[key]
            texts, numbers = parts.setdefault((lang, shard), ([], []))
            texts.append(phrase)
            numbers.append(n)
        for (lang, shard), (texts, numbers) in parts.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "shard": [shard], "phrases": pa.array([b"\n".join(texts)], pa.binary()),
                                              "counts": pa.array([np.array(numbers, np.int64).tobytes()], pa.binary())})

    def total(table: pa.Table) -> pa.Table:
        phrases = pa.array([p for part in table["phrases"].to_pylist() for p in part.split(b"\n")], pa.binary())
        counts = np.concatenate([np.frombuffer(part.as_buffer(), np.int64) for part in table["counts"]])
        sums = pa.table({"phrase": phrases, "n": counts}).group_by("phrase").aggregate([("n", "sum")])
        sums = sums.filter(pc.greater_equal(sums["n_sum"], least))
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(sums), pa.string()),
                         "phrase": sums["phrase"].cast(pa.string()), "n": sums["n_sum"]})

    exact = (texts.mapInArrow(count, "lang string, shard long, phrases binary, counts binary").groupBy("lang", "shard")
             .applyInArrow(total, "lang string, phrase string, n long"))
    return land(exact, "frequent_phrases"), words


def joined(words: Column, first: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words stand together than by chance.

    Texts are cut into pieces at ``. , ; : ! ?`` and line breaks; words are what spaces and tabs
    separate, with A-Z in lower case. A phrase has two to five words of one piece and occurs
    ``a >= least`` times. Cut in two, its parts occur ``l`` and ``r`` times; with ``n`` words in the
    language its score is ``floor(1000 * a * n / (l * r))``, at the cut where that is smallest (the
    first of several). A phrase that never occurs outside one longer phrase is left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; equal scores are
    ranked by ``a``, then by phrase. A null text counts as empty and a null language as ``und``.
    Repeated rows count each time; an empty table gives an empty result.
    """
    runs, totals = frequent_runs(docs, least)
    part = lambda name, count: runs.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    phrases = (runs.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).where("size > 1")
               .withColumnRenamed("n", "a"))
    cuts = phrases.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    halves = (cuts.select("lang", "phrase", "a", "cut", joined("words", 1, F.col("cut")).alias("head"),
                          joined("words", F.col("cut") + 1, F.col("size") - F.col("cut")).alias("tail"))
              .join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
              .join(F.broadcast(totals.withColumnRenamed("words", "n")), "lang"))  # one row per language
    score = F.expr("(1000 * cast(a as decimal(14,0)) * cast(n as decimal(18,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    lowest = (halves.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "n", "best.*"))
    # Every shorter phrase inside a phrase, with the largest count of those it is inside of.
    spans = [(i, k) for k in range(2, MOST_WORDS) for i in range(1, MOST_WORDS - k + 2)]
    inner = F.array(*(F.when((F.col("size") > k) & (F.col("size") >= i + k - 1), joined("words", i, F.lit(k))) for i, k in spans))
    inside = (phrases.where("size > 2").select("lang", "a", F.explode(inner).alias("phrase")).where("phrase is not null")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    own = lowest.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language among those that occur 100 times."""
    return collocations(read_table(spark, root, "documents"))
