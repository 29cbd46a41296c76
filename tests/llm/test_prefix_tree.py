"""Trees of conversations against a brute-force version over all beginnings."""

import collections
import hashlib
import random
import re
import zlib

import pytest

from tuneval.llm.prefix_tree import conversation_tree, prefix_tree, sequences, with_shared_openings

SCHEMA = "conv_id long, turn long, role string, text string, key string, n_convs long"


def nodes(turns_of):
    """Rows of the tree for a dictionary from id to a list of (role, text)."""
    found = collections.defaultdict(list)
    for conv, turns in turns_of.items():
        for d in range(len(turns) + 1):
            found[tuple(turns[:d])].append(conv)
    children = collections.Counter(p[:-1] for p in found if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, members in found.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(members) - 1) * words
    ends = lambda p: hashlib.sha256(",".join(str(c) for c in sorted(found[p]) if len(turns_of[c]) == len(p)).encode()).hexdigest()
    return sorted((min(m), len(p), min(found[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], ends(p))
                  for p, m in found.items())


@pytest.fixture(scope="module")
def conversations():
    """Made-up chat turns: many conversations start alike, some are equal, some are one long run of the same turn."""
    rng = random.Random(4)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["hi", "hi  there", "", None, "a\tb c", "é"]))
    out = {i: [turn() for _ in range(rng.randint(1, 5))] for i in range(3, 150) if i != 40}
    out |= {i: [("user", "same"), ("assistant", "again and again")] for i in range(200, 290)}
    out |= {i: [("user", "same"), ("assistant", "again and again"), ("user", f"number {i // 3}")] for i in range(290, 320)}
    return out | {400: [("user", "x")] * 300, -5: [("user", "x")] * 7, 401: [("user", "y")]}


def table(spark, conversations):
    rows = [(c, None if t == 0 else t, *turn, "k", 1) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def filled(turns):
    return [(r or "", t or "") for r, t in turns]


@pytest.mark.parametrize("per_shard", [15, 100_000])
def test_conversation_tree(spark, conversations, per_shard):
    rows = conversation_tree(table(spark, conversations), per_shard).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[:2]) == nodes({c: filled(t) for c, t in conversations.items()})


def test_tree_with_shared_openings(spark, conversations):
    built = {}
    for c, turns in conversations.items():
        h = zlib.crc32(str(c).encode()) % 4
        built[c] = filled(conversations.get(c - c % 20, [])[:h] + turns[h:]) if c >= 0 else None
    del built[-5]
    rows = prefix_tree(with_shared_openings(sequences(table(spark, conversations).where("conv_id >= 0"))), 40).collect()
    assert any(not turns for turns in built.values())
    assert sorted(map(tuple, rows), key=lambda r: r[:2]) == nodes(built)


def test_no_conversations(spark):
    none = table(spark, {1: [("user", "x")]})
    assert conversation_tree(none.limit(0)).collect() == []
    assert conversation_tree(none.selectExpr("cast(null as long) as conv_id", "turn", "role", "text")).collect() == []
