"""The tree of common beginnings of conversations, and the tokens that sharing them would save.

Every turn has a code from a dictionary of distinct turns, so that a conversation is a list of numbers.
Conversations are dealt to shards by ranges of these lists; each shard keeps its own in a ternary
search tree, where the turns that can follow the same beginning form a binary tree. Inserting
the median first, then those of both halves, keeps these balanced. One pass over the nodes from the
last made to the first sums up members, leaves and savings.

In this order a beginning can only be in several shards if it is one of the first list of a shard or of the
last. A shard knows the lists on either side of its own and counts each leaf and each node's words in one
shard only, so the parts of such nodes simply add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tuneval.llm.tables import land, read_table, text_or_empty

NODE = {"shard": pa.int32(), "key": pa.binary(), "parent_key": pa.binary(), "depth": pa.int64(), "conv_id": pa.int64(),
        "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(),
        "saved_tokens": pa.int64(), "ends": pa.string()}
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def turn_codes(turns: DataFrame) -> Column:
    """A number for each distinct turn, from ``role`` and ``text``: a hash that is different for all turns given."""
    other = F.xxhash64(F.lit(-1), "text", "role")
    for seed in range(100):
        code = F.xxhash64(F.lit(seed), "role", "text")
        several = turns.groupBy(code.alias("code")).agg(F.min(other).alias("low"), F.max(other).alias("high")).where("low < high")
        if several.isEmpty():
            return code
    raise ValueError("no hash tells these turns apart")


def sequences(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id``: the ``codes`` of its turns in order and their ``words``."""
    turns = (conversations.where("conv_id is not null")
             .select(F.col("conv_id").cast("long"), "turn", text_or_empty("role").alias("role"), text_or_empty("text").alias("text")))
    turn = F.struct("turn", turn_codes(turns).alias("code"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.col("turns.code").alias("codes"), F.col("turns.words").alias("words"))


def common(one: list | None, two: list) -> int:
    """How many first entries two lists share; -1 if there is no first list."""
    if one is None:
        return -1
    return next((i for i, (a, b) in enumerate(zip(one, two)) if a != b), min(len(one), len(two)))


class SearchTree:
    """A ternary search tree of lists of codes; node 0 is the empty beginning."""

    def __init__(self) -> None:
        self.code, self.low, self.high, self.next = [0], [0], [0], [0]
        self.parent, self.depth, self.words = [-1], [0], [0]

    def insert(self, codes: list[int], words: list[int]) -> list[int]:
        """The nodes of all beginnings of the list, made where they are missing."""
        path = [0]
        for depth, code in enumerate(codes, 1):
            node, links, at = self.next[path[-1]], self.next, path[-1]
            while node and self.code[node] != code:
                links, at = (self.low if code < self.code[node] else self.high), node
                node = links[at]
            if not node:
                node = links[at] = len(self.code)
                for values, value in ((self.code, code), (self.low, 0), (self.high, 0), (self.next, 0), (self.parent, path[-1]),
                                      (self.depth, depth), (self.words, words[depth - 1])):
                    values.append(value)
            path.append(node)
        return path


def shard_nodes(shard: int, rows: list[tuple[list, int, list]], before: list | None, after: list | None) -> list[dict]:
    """The nodes of one shard; those that other shards may have too come with a ``key``.

    ``rows`` holds codes, id and words of each conversation in order. ``before`` is the last list of the
    shard before, ``after`` the first one of the next.
    """
    ids: dict[int, list[int]] = {}
    starts = [i for i in range(len(rows)) if i == 0 or rows[i][0] != rows[i - 1][0]] + [len(rows)]
    tree, halves, first, last = SearchTree(), [(0, len(starts) - 1)], [], []
    while halves:
        low, high = halves.pop()
        if low < high:
            middle = (low + high) // 2
            a, b = starts[middle], starts[middle + 1]
            path = tree.insert(rows[a][0], rows[a][2])
            ids[path[-1]] = [row[1] for row in rows[a:b]]
            first, last = (path if a == 0 else first), (path if b == len(rows) else last)
            halves += [(low, middle), (middle + 1, high)]
    begun, goes_on = set(first[:common(before, rows[0][0]) + 1]), set(last[:common(after, rows[-1][0]) + 1])

    size = len(tree.code)
    members, children, leaves, saved = ([0] * size for _ in range(4))
    smallest = [None] * size
    for node in reversed(range(size)):
        own = ids.get(node, [])
        members[node] += len(own)
        smallest[node] = min(x for x in (smallest[node], own[0] if own else None) if x is not None)
        # A node without children here may have some in the next shard, which then decides.
        leaves[node] += not tree.next[node] and node not in goes_on
        saved[node] += (members[node] - (node not in begun)) * tree.words[node]
        up = tree.parent[node]
        if up >= 0:
            members[up] += members[node]
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            children[up] += node not in begun
            smallest[up] = smallest[node] if smallest[up] is None else min(smallest[up], smallest[node])

    keys = {}
    for path, shared in ((first, begun), (last, goes_on)):
        digest = hashlib.blake2b(digest_size=16)
        for node in path:
            if node not in shared:
                break
            digest.update(tree.code[node].to_bytes(8, "little", signed=True))
            keys[node] = digest.digest()
    out = []
    for node in range(size):
        up, ends = tree.parent[node], ",".join(map(str, ids.get(node, [])))
        out.append({"shard": shard, "key": keys.get(node), "parent_key": keys.get(up), "depth": tree.depth[node], "conv_id": smallest[node],
                    "parent_conv_id": smallest[up] if up >= 0 else None, "n_convs": members[node], "n_children": children[node],
                    "n_leaves": leaves[node], "saved_tokens": saved[node],
                    "ends": ends if node in keys else hashlib.sha256(ends.encode()).hexdigest()})
    return out


def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids that end at each node, from its lists of ids in order; only one list is held at a time."""
    now, digest = None, None
    result = lambda: pa.RecordBatch.from_pydict({"key": pa.array([now], pa.binary()), "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for key, ends in zip(*batch.columns[:2]):
            if key.as_py() != now:
                if now is not None:
                    yield result()
                now, digest, empty = key.as_py(), hashlib.sha256(), True
            if len(ends.as_buffer()):
                digest.update(b"" if empty else b",")
                digest.update(ends.as_buffer())
                empty = False
    if now is not None:
        yield result()


def prefix_tree(lists: DataFrame, per_shard: int = 200_000) -> DataFrame:
    """All distinct beginnings of the lists ``codes``, from the empty one, as a tree.

    ``lists`` has ``conv_id``, ``codes`` and ``words``, one number for each code. Returns a row for each
    beginning: ``conv_id`` (the smallest that starts so), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens`` (in its subtree: words that follow when each
    beginning is kept once instead of once a conversation) and ``ends_sha256`` (the ids of the conversations that
    end here). Shards hold about ``per_shard`` turns, and there are at least as many as Spark runs tasks at once.
    """
    spark = lists.sparkSession
    lists = land(lists, "turn_lists")
    turns = lists.agg(F.sum(F.size("codes") + 1)).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, turns // per_shard + 1)
    dealt = land(lists.repartitionByRange(shards, "codes", "conv_id").withColumn("shard", F.spark_partition_id()), "turn_shards")
    in_order = Window.orderBy("shard")  # one row for each shard
    edges = (dealt.groupBy("shard").agg(F.min("codes").alias("first"), F.max("codes").alias("last"))
             .select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after")))

    def build(rows: pa.Table, edge: pa.Table) -> pa.Table:
        values = sorted(zip(*(rows[c].to_pylist() for c in ("codes", "conv_id", "words"))), key=lambda r: r[:2])
        around = edge.to_pylist()[0]
        return pa.Table.from_pylist(shard_nodes(around["shard"], values, around["before"], around["after"]), pa.schema(NODE))

    schema = ("shard int, key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
              "n_children long, n_leaves long, saved_tokens long, ends string")
    nodes = land(dealt.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(build, schema), "shard_nodes")
    parts = nodes.where("key is not null")
    hashed = (parts.select("key", "ends", "shard").repartition("key").sortWithinPartitions("key", "shard").select("key", "ends")
              .mapInArrow(hash_ends, "key binary, ends_sha256 string"))
    merged = land(parts.groupBy("key").agg(F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"),
                                           F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in SUMS))
                  .join(hashed, "key"), "merged_nodes")
    # At most two paths of each shard are merged.
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_parent"))
    whole = (nodes.where("key is null").withColumnRenamed("ends", "ends_sha256").drop("shard", "key")
             .unionByName(merged.drop("key").withColumn("parent_conv_id", F.lit(None).cast("long"))))
    return (whole.join(F.broadcast(parents) if merged.count() <= 1_000_000 else parents, "parent_key", "left")
            .select("conv_id", "depth", F.coalesce("merged_parent", "parent_conv_id").alias("parent_conv_id"), *SUMS, "ends_sha256"))


def with_shared_openings(lists: DataFrame, block: int = 20, most: int = 4) -> DataFrame:
    """Conversations whose first turns come from another one, as when several are continued from one opening.

    In each block of ``block`` ids, a conversation gets its first 0 to ``most - 1`` turns (by CRC-32 of its id)
    from the first id of the block, as far as that has them, and its own turns after these.
    """
    opening = (lists.where(F.col("conv_id") % block == 0)
               .select(F.col("conv_id").alias("opening"), *(F.slice(c, 1, most - 1).alias(f"opening_{c}") for c in ("codes", "words"))))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % most).cast("int")
    rest = lambda c: F.slice(c, taken + 1, F.greatest(F.size(c) - taken, F.lit(0)))
    new = lambda c: F.concat(F.slice(F.coalesce(f"opening_{c}", F.slice(c, 1, 0)), F.lit(1), taken), rest(c)).alias(c)
    return (lists.withColumn("opening", F.col("conv_id") - F.col("conv_id") % block).join(opening, "opening", "left")
            .select("conv_id", new("codes"), new("words")))


def conversation_tree(conversations: DataFrame, per_shard: int = 200_000) -> DataFrame:
    """The tree of beginnings of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) as they are.

    Turns are in order of ``turn``, nulls first; turns with the same number, and repeated rows, all count.
    A null role or text is empty. Rows without ``conv_id`` are left out; an empty table has no nodes.
    A conversation's codes must fit in memory, 8 bytes a turn.
    """
    return prefix_tree(sequences(conversations), per_shard)


def opening_tree(spark: SparkSession, root: str) -> DataFrame:
    """The tree of beginnings of the conversations when those of each block continue a shared opening."""
    return prefix_tree(with_shared_openings(sequences(read_table(spark, root, "conversations"))))
