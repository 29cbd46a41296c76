"""Packing and token counts against the tokenizer itself."""

import os
import random
import zlib
from array import array

import numpy as np
import pytest
import tokenizers

from tuneval.llm import near_duplicates, packing, quality
from tuneval.llm.encoder import default_folder
from tuneval.llm.packing import best_fit, pack_documents
from tuneval.llm.tables import BATCH_BYTES, small_batches
from tuneval.llm.token_counts import build_trees, edit_documents

TEXTS = [None, "", " ", "  a  b\n\n c ", "It's <|endoftext|> here", "tab\tand\x1c \x85odd spaces　あ い", "word " * 2500,
         "x" * 5000, "Über größere Wörter 123 45!", "same", "same"]


@pytest.fixture(scope="module")
def encode():
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(default_folder(), "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, piece int").repartition(2)


def test_pieces_hold_every_id_once(docs, encode):
    rows = pack_documents(docs, size=64, per_bin=30).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [x for r in own for x in r.ids]
        assert ids == [*encode(text), 0] and {r.doc_tokens for r in own} == {len(ids)}
        assert all(r.ids_crc32 == zlib.crc32(array("I", r.ids).tobytes()) and r.length == len(r.ids) for r in own)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_best_fit_takes_the_tightest_window():
    lengths = np.random.default_rng(3).integers(1, 101, 3000)
    windows, offsets = best_fit(lengths, 100)
    space = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [s for s in space if s >= length]
        if fitting:
            space.remove(min(fitting))
        space.append((min(fitting) if fitting else 100) - length)
    assert windows.max() + 1 == len(space)
    assert sorted(100 - np.bincount(windows, lengths).astype(int)) == sorted(space)


def test_counts_stay_right_under_edits(spark, encode):
    rng = random.Random(2)
    rows, expected = [], {}
    for i, text in enumerate([*TEXTS, "some words and more of them " * 60]):
        edits, now = [], text or ""
        for _ in range(8):
            start = rng.randint(0, len(now) + 3)
            edit = (start, start + rng.choice([0, 1, 7, 400]), rng.choice(["", " ", "new", " two words ", "\n", None]))
            a, b = min(edit[0], len(now)), min(edit[1], len(now))
            edits.append(edit)
            now = now[:a] + (edit[2] or "") + now[b:]
        rows.append((i, text, edits))
        expected[i] = (now, len(encode(text)), len(encode(now)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,stop:int,text:string>>")
    edited = edit_documents(build_trees(docs, keep=("edits",))).collect()
    assert {r.doc_id: (r.text, r.tokens_before, r.n_tokens) for r in edited} == expected
    assert all(sum(r.leaf_chars) == len(r.text) and sum(r.leaf_tokens) == r.n_tokens for r in edited)


def test_empty_tables(docs):
    assert pack_documents(docs.where("false")).count() == build_trees(docs.where("false")).count() == 0


def test_long_texts_reach_python_in_short_batches(spark, monkeypatch):
    def checked(batches):
        for batch in batches:
            assert batch.nbytes < 4_000_000
            yield from small_batches([batch])

    docs = spark.range(60, numPartitions=1).selectExpr("id doc_id", "repeat(concat('word', id, ' '), 30000) text")
    labels = spark.range(3).selectExpr("id doc_id", "cast(id % 2 as int) quality")
    for module in (packing, quality, near_duplicates):
        monkeypatch.setattr(module, "small_batches", checked)
    assert pack_documents(docs).select("doc_id").distinct().count() == 60
    assert near_duplicates.drop_near_copies(docs).count() == 60
    quality.drop_poor_documents(docs, labels).count()
    assert spark.conf.get(BATCH_BYTES, None) is None
