"""Exact copies, near copies, repeated passages and components against brute force on small rows."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from tuneval.llm.components import components
from tuneval.llm.exact_dedup import drop_exact_copies, exact_copies
from tuneval.llm.minhash import groups, minhash_groups, minhashes
from tuneval.llm.near_duplicates import drop_near_copies, near_copies
from tuneval.llm.passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, count long, first string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts):
    """Documents with columns whose names operators might use for themselves."""
    return spark.createDataFrame([(i, t, "en", None, 7, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: originals, copies with few or many changed words, shared passages, odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeéF", k=rng.randint(1, 5)))
    out = [None, "", "  \n", "one", "One", "one two", "x" * 3000, "la " * 300, "la " * 299]
    shared = [word() for _ in range(70)]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(30, 160))]
        out.append(" ".join(base))
        for changes in (0, 1, 2, 6):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = word()
            out.append(" \n".join(copy) if changes == 1 else " ".join(copy))
        out.append(" ".join([word() for _ in range(9)] + shared[rng.randint(0, 25):] + [word()]))
    return out


def test_exact_copies(spark, texts):
    rows = {r.doc_id: r for r in exact_copies(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        group = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(group), len(group), i == max(group))
        assert rows[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    left = drop_exact_copies(documents(spark, texts))
    assert left.columns == documents(spark, texts).columns
    assert {r.doc_id for r in left.collect()} == {i for i, r in rows.items() if r.kept}


def near_groups(texts, n, percent):
    """The number of n-grams and the group of each text, from comparing all pairs."""
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80), (1, 50)])
def test_near_copies(spark, texts, n, percent):
    rows = near_copies(documents(spark, texts), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == near_groups(texts, n, percent)


@pytest.mark.parametrize("n, percent", [(5, 85), (4, 80)])
def test_minhash_groups(spark, texts, n, percent):
    rows = minhash_groups(documents(spark, texts + texts[:30]), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == near_groups(texts + texts[:30], n, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_minhash_tables_find_pairs_at_the_limit():
    """Of sets with a similarity of 0.85, at most one in a thousand pairs has no key in common."""
    rng = np.random.default_rng(1)
    missed = 0
    for _ in range(100):
        shared = rng.integers(0, 1 << 63, (20, 85)).astype(np.uint64)
        own = rng.integers(0, 1 << 63, (2, 20, 8)).astype(np.uint64)
        keys = []
        for side in own:
            sets = np.concatenate([shared, side], axis=1)
            values = minhashes(sets.reshape(-1), np.arange(0, sets.size + 1, 93), 60)
            keys.append([groups(values[:30], 3), groups(values[30:], 3)])
        missed += int((~((keys[0][0] == keys[1][0]).any(axis=1) & (keys[0][1] == keys[1][1]).any(axis=1))).sum())
    assert missed <= 2


def test_drop_near_copies_keeps_one_of_each_group(spark, texts):
    groups = near_copies(documents(spark, texts)).collect()
    left = drop_near_copies(documents(spark, texts))
    assert {r.doc_id for r in left.collect()} == {r.component_id for r in groups}


def test_repeated_passages(spark, texts):
    words = [WORD.findall(t or "") for t in texts]
    first = {}
    for i, own in enumerate(words):
        for s in range(len(own) - 49):
            first.setdefault(tuple(own[s:s + 50]), i)
    rows = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert len(rows) == len(texts) and sum(r.n_removed for r in rows.values()) > 500
    for i, own in enumerate(words):
        gone = {k for s in range(len(own) - 49) if first[tuple(own[s:s + 50])] < i for k in range(s, s + 50)}
        assert (rows[i].n_words, rows[i].n_removed) == (len(own), len(gone))
        assert rows[i].text == " ".join(w for k, w in enumerate(own) if k not in gone)


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 30)}, 201: 200, 202: 200}


def test_empty_tables(spark):
    none = documents(spark, ["a"]).where("false")
    assert exact_copies(none).count() == near_copies(none).count() == minhash_groups(none).count() == remove_repeated_passages(none).count() == 0
