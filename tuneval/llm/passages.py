"""Removing passages that earlier documents already have, found with Aho-Corasick automata.

1. Of every window of 50 words, the ten-word phrase with the smallest hash is noted, so equal
   windows note equal phrases wherever they are. Phrases noted in several documents are confirmed
   as recurring.
2. The recurring phrases are compiled into automata, a few thousand in each. A phrase is in the
   automaton for the first document that has it, so a document that copies from few others has its
   phrases in few automata.
3. Documents are streamed through the automata that hold phrases of theirs, which locates every
   occurrence. The windows that noted a located phrase are candidates.
4. A candidate that also starts in a document with a smaller id is removed, word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneval.llm.tables import land, read_table, small_batches, text_or_empty, with_ids
from tuneval.llm.words import Words, split_words, window_hashes

PHRASE_WORDS = 10


def sliding(values: np.ndarray, n: int, best: np.ufunc) -> np.ndarray:
    """The minimum or maximum of each run of ``n`` values."""
    width = 1
    while 2 * width <= n:
        values = best(values[:-width], values[width:])
        width *= 2
    return best(values[:len(values) - (n - width)], values[n - width:]) if n > width else values


def least_phrases(hashes: np.ndarray, row: np.ndarray, span: int) -> np.ndarray:
    """The smallest hash of each run of ``span`` phrases; 0 for runs that aren't within one text."""
    least = sliding(hashes, span, np.minimum)
    least[row[:len(least)] != row[span - 1:]] = 0
    return least


def noted_phrases(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the phrases noted for the windows of each text, and the first word of each."""
    span = window - PHRASE_WORDS + 1
    hashes, at = window_hashes(words, PHRASE_WORDS)
    if len(hashes) < span:
        return hashes[:0], at[:0]
    least = least_phrases(hashes, words.row[at], span)
    edge = np.zeros(span - 1, np.uint64)
    noted = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), span, np.maximum) == hashes)
    return hashes[noted], at[noted]


def find_phrases(texts: DataFrame, window: int) -> DataFrame:
    """The noted phrases of each document, each once: ``doc_id`` and ``phrase``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = split_words(batch.column("text"))
            hashes, at = noted_phrases(words, window)
            row = words.row[at]
            order = np.lexsort((hashes, row))
            row, hashes = row[order], hashes[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row[new])), pa.array(hashes[new].view(np.int64))], ["doc_id", "phrase"])

    return texts.select("doc_id", "text").mapInArrow(find, "doc_id long, phrase long")


def read_phrases(texts: DataFrame, window: int) -> DataFrame:
    """The words of the phrases listed in the column ``phrases`` of each document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = split_words(batch.column("text"))
            hashes, at = noted_phrases(words, window)
            row, found, ids = words.row[at], [], batch.column("doc_id").to_pylist()
            ends = np.searchsorted(row, np.arange(len(batch) + 1))
            for i, wanted in enumerate(batch.column("phrases")):
                own = slice(ends[i], ends[i + 1])
                wanted = np.asarray(wanted.values, dtype=np.int64).view(np.uint64)
                _, first = np.unique(hashes[own], return_index=True)
                for start in at[own][first][np.isin(hashes[own][first], wanted)]:
                    span = words.data[words.begin[start]:words.end[start + PHRASE_WORDS - 1]].tobytes()
                    found.append((ids[i], b" ".join(span.split()).decode()))
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())],
                                             ["doc_id", "words"])

    return texts.select("doc_id", "text", "phrases").mapInArrow(read, "doc_id long, words string")


def windows_around(phrases: list[str], texts: pa.Table, window: int) -> pa.Table:
    """Stream texts through the automaton of ``phrases``: the windows that note one of them."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in phrases:
        automaton.add_word(f" {phrase} ")
    automaton.make_automaton()
    found = []
    for batch in small_batches(iter(texts.select(["doc_id", "text"]).combine_chunks().to_batches())):
        words = split_words(batch.column("text"))
        hashes, at = window_hashes(words, PHRASE_WORDS)
        first_word = np.searchsorted(words.row, np.arange(len(batch)))
        located = []
        for first, text in zip(first_word.tolist(), batch.column("text").to_pylist()):
            flat = b" ".join([b"", *text.encode().split(), b""]).decode()
            ends = [end for end, _ in automaton.iter(flat)]
            if ends:
                gaps = np.flatnonzero(np.frombuffer(flat.encode("utf-32-le"), np.uint32) == 32)
                located.append(first + np.searchsorted(gaps, ends) - PHRASE_WORDS)
        span = window - PHRASE_WORDS + 1
        if not located or len(hashes) < span:
            continue
        known = np.full(len(hashes), np.iinfo(np.uint64).max)
        place = np.searchsorted(at, np.concatenate(located))
        known[place] = hashes[place]
        least = least_phrases(hashes, words.row[at], span)
        start = at[np.flatnonzero((least > 0) & (sliding(known, span, np.minimum) == least))]
        windows, first = window_hashes(words, window)
        row = words.row[start]
        found.append((batch.column("doc_id").to_numpy()[row], start - first_word[row],
                      windows[np.searchsorted(first, start)].view(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("doc_id", "start", "window"), columns)))


def candidate_windows(texts: DataFrame, window: int, per_automaton: int = 4000, task_bytes: int = 1 << 24) -> DataFrame:
    """Windows that may recur: ``doc_id``, ``start`` (a word's number) and the hash ``window``."""
    noted = land(find_phrases(texts, window), "noted_phrases")
    recurring = (noted.groupBy("phrase").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                 .where("first < last").drop("last"))
    found = land(noted.join(recurring, "phrase"), "recurring_phrases")
    automata = found.where("doc_id = first").count() // per_automaton + 1
    automaton = F.pmod(F.xxhash64("first"), F.lit(automata)).alias("automaton")

    sources = land(found.where("doc_id = first").groupBy("doc_id").agg(F.collect_list("phrase").alias("phrases")), "phrase_sources")
    phrases = land(read_phrases(with_ids(texts, sources.select("doc_id")).join(sources, "doc_id"), window)
                   .select(F.col("doc_id").alias("first"), "words").select(automaton, "words").distinct(), "phrases")
    routes = land(found.select("doc_id", automaton).distinct(), "routes")
    streamed = with_ids(texts, routes, "inner")
    # An automaton that many documents need is built in several tasks, each with a part of them.
    parts = land(streamed.groupBy("automaton").agg((F.sum(F.octet_length("text")) / task_bytes + 1).cast("int").alias("parts")), "parts")
    streamed = streamed.join(F.broadcast(parts), "automaton").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    phrases = phrases.join(F.broadcast(parts), "automaton").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1)))

    def stream(known: pa.Table, documents: pa.Table) -> pa.Table:
        return windows_around(known["words"].to_pylist() if len(documents) else [], documents, window)

    keys = ["automaton", "part"]
    return (phrases.select(*keys, "words").groupBy(*keys)
            .cogroup(streamed.select(*keys, "doc_id", "text").groupBy(*keys))
            .applyInArrow(stream, "doc_id long, start long, window long"))


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words which an earlier document has too.

    Words are runs of characters other than ASCII white space. Earlier means a smaller ``doc_id``, and
    runs are judged on the input: what is removed elsewhere doesn't matter. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, the words that stay joined by single spaces. Null texts have
    no words, and shorter texts than a window stay whole. Rows that repeat a doc_id don't remove each
    other's words. The ids must not be null.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    # A later copy of a whole text has all its windows in the first one, which also stands for it elsewhere.
    first = texts.groupBy(F.sha2("text", 256).alias("key")).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = land(texts.select("doc_id", F.sha2("text", 256).alias("key")).join(first, "key").where("doc_id > first")
                  .select("doc_id").distinct(), "later_copies")
    originals = with_ids(texts, copies, "left_anti")
    candidates = land(candidate_windows(originals, window), "candidate_windows")
    first = candidates.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    repeated = land(candidates.join(first, "window").where("first < doc_id").groupBy("doc_id")
                    .agg(F.collect_set("start").alias("starts")), "repeated_windows")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, removed, kept = [], [], []
            for text, starts, copy in zip(batch.column("text").to_pylist(), batch.column("starts"), batch.column("copy").to_pylist()):
                words = np.array(text.encode().split(), dtype=object)
                covered = np.zeros(len(words) + 1, np.int64)
                if starts.is_valid:
                    at = np.asarray(starts.values, dtype=np.int64)
                    covered[at] += 1
                    np.add.at(covered, at + window, -1)
                if copy and len(words) >= window:
                    covered[0] += 1
                stay = np.cumsum(covered)[:-1] == 0
                counts.append(len(words))
                removed.append(int(len(words) - stay.sum()))
                kept.append(b" ".join(words[stay]).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "text"])

    ids = repeated.select("doc_id")
    some = with_ids(originals, ids).join(repeated, "doc_id")
    none = F.lit(None).cast("array<long>")
    others = with_ids(originals, ids, "left_anti").withColumn("starts", none)
    whole = with_ids(texts, copies).withColumn("starts", none).withColumn("copy", F.lit(True))
    return some.unionByName(others).withColumn("copy", F.lit(False)).unionByName(whole).mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 50 words that earlier ones have."""
    return (remove_repeated_passages(read_table(spark, root, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
