"""What each stage of the corpus pipeline keeps, up to the packed sequences."""

import collections
import itertools
import os
import re

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from tuneval.llm.mixing import by_domain
from tuneval.llm.tables import land, read_table


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_rows_of_every_stage(spark):
    root = os.path.join(data_dir(), "sf0.001")
    given = read_table(spark, root, "documents").withColumn("domain", F.concat(F.lit("news."), "lang"))
    labels = read_table(spark, root, "labels")
    kept = {}
    docs = given
    for name, stage in corpus_pipeline.STAGES:
        docs = land(stage(spark, docs, root), "tested_stage")
        kept[name] = docs.collect()
        assert name == "packing" or docs.columns == given.columns
    whole = {r.doc_id: r for r in given.collect()}
    good, unique, apart, mixed, packed = kept.values()

    label = {r.doc_id: r.quality for r in labels.collect() if r.quality is not None}
    left = {r.doc_id for r in good}
    assert sum((doc in left) == (q == 1) for doc, q in label.items() if doc in whole) >= 0.95 * len(label)
    newest = {}
    for r in good:
        newest[r.text or ""] = max(r.doc_id, newest.get(r.text or "", -1))
    assert {r.doc_id for r in unique} == set(newest.values())
    sets = {r.doc_id: shingle_set(r.text) for r in unique}
    similar = [(a, b) for a, b in itertools.combinations(sorted(sets), 2)
               if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = {i: i for i in sets}
    for _ in range(len(similar)):
        for a, b in similar:
            group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id for r in apart} == set(group.values())
    # Rows come out of mixing as they went in, also their own domains.
    assert {r.doc_id for r in mixed} <= {r.doc_id for r in apart} and all(r == whole[r.doc_id] for r in mixed)

    copies, sequences = collections.Counter(r.doc_id for r in mixed), collections.defaultdict(list)
    tokens = collections.defaultdict(int)
    for r in packed:
        tokens[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    size = {r.doc_id: r.doc_tokens for r in packed}
    assert {d: n * size[d] for d, n in copies.items()} == tokens
    for pieces in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(pieces)))
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_documents_keep_their_domain(spark):
    docs = spark.createDataFrame([(1, "src1", "news.example"), (2, "src2", None)], "doc_id long, source string, domain string")
    assert by_domain(docs).collect() == docs.collect()
    assert [r.domain for r in by_domain(docs.drop("domain")).collect()] == ["src", "src"]
