"""Nearest vectors by cosine, found with randomly rotated one-bit codes.

Each unit vector is rotated at random and reduced to the signs of its components. With the inner
product of a vector and its own code as a correction, the code gives an unbiased estimate of the
inner product with any query, and a bound on the error that holds with high probability. Only
vectors whose bound reaches beyond the nearest found so far are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneval.llm.tables import land, read_table

CODES = "vec_id long, vector binary, code binary, fit double, dim int"
FOUND = "query_id long, vec_id long, score double"


def rotation(dim: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def encode_vectors(vectors: DataFrame, seed: int = 7) -> DataFrame:
    """The index: a packed code and its correction ``fit`` for each usable vector.

    Vectors that are null, empty or zero, or hold null or non-finite components, are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, np.array(v, dtype=np.float64)) for i, v in zip(*(c.to_pylist() for c in batch.columns))
                    if v and None not in v]
            rows = [(i, v) for i, v in rows if np.isfinite(v).all() and v.any()]
            for dim in {len(v) for _, v in rows}:
                ids, own = zip(*((i, v) for i, v in rows if len(v) == dim))
                matrix = np.stack(own)
                matrix /= np.abs(matrix).max(axis=1, keepdims=True)
                turned = matrix @ rotation(dim, seed)
                fit = np.abs(turned).sum(axis=1) / np.sqrt(dim) / np.linalg.norm(turned, axis=1)
                codes = np.packbits(turned > 0, axis=1)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": pa.array(ids, pa.int64()), "vector": [v.tobytes() for v in own],
                    "code": [c.tobytes() for c in codes], "fit": fit, "dim": pa.array([dim] * len(ids), pa.int32())})

    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(encode, CODES)


def nearest_in_block(codes: pa.Table, queries: pa.Table, k: int, seed: int, sigmas: float) -> pa.Table:
    """The ``k`` nearest of one block of coded vectors for each of a block of queries."""
    dim = codes["dim"][0].as_py()
    matrix = lambda column, kind: np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1)
    order = np.argsort(codes["vec_id"].to_numpy(), kind="stable")
    ids, fit = codes["vec_id"].to_numpy()[order], codes["fit"].to_numpy()[order]
    vectors = matrix(codes["vector"], np.float64)[order]
    signs = np.unpackbits(matrix(codes["code"], np.uint8)[order], axis=1, count=dim).astype(np.float32) * 2 - 1
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    error = sigmas * np.sqrt(np.maximum(1 - fit ** 2, 0) / max(dim - 1, 1)) / fit
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    turn = rotation(dim, seed)
    for query_id, query in zip(queries["vec_id"].to_pylist(), matrix(queries["vector"], np.float64)):
        turned = query @ turn / np.linalg.norm(query)
        estimate = signs @ turned.astype(np.float32) / np.sqrt(dim) / fit
        mine = ids != query_id
        upper = np.where(mine, estimate + error, -np.inf)
        # Compare the most promising ones first; they set what the bounds of others must reach.
        first = np.argpartition(-np.where(mine, estimate, -np.inf), min(k, len(ids) - 1))[:k + 1]
        score = lambda at: (vectors[at] * query).sum(axis=1) / (norms[at] * np.sqrt((query * query).sum()))
        reach = np.sort(score(first[mine[first]]))[::-1][:k]
        at = np.flatnonzero(mine & (upper >= (reach[-1] if len(reach) == k else -np.inf)))
        at = np.union1d(at, first[mine[first]])
        exact = score(at)
        best = np.lexsort((ids[at], -exact))[:k]
        out.append((np.full(len(best), query_id), ids[at][best], exact[best]))
    columns = [np.concatenate(c) for c in zip(*out)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, seed: int = 7, sigmas: float = 3.0,
            block_vectors: int = 8192, block_queries: int = 4096) -> DataFrame:
    """The ``k`` nearest vectors of each query by cosine, without the query's own row.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, the cosine of the original vectors in double precision; ties go to the smaller
    vec_id. Queries with fewer candidates get all of them. Vectors are compared with those of the
    same length only. Repeated rows of a vec_id count once. ``is_query`` is a condition on vec_id. ``sigmas`` widens the error bounds:
    larger values find more and compare more.

    Vectors and queries are dealt into blocks, and each pair of blocks is one task's work, so
    memory doesn't depend on the size of the table.
    """
    index = land(encode_vectors(vectors, seed).dropDuplicates(["vec_id"]), "vector_codes")
    queries = index.where(is_query)
    n_blocks = index.count() // block_vectors + 1
    n_query_blocks = queries.count() // block_queries + 1
    block = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = index.withColumn("block", block(n_blocks, 0)).withColumn("query_block", every(n_query_blocks))
    right = (queries.select("vec_id", "vector", "dim").withColumn("query_block", block(n_query_blocks, 1))
             .withColumn("block", every(n_blocks)))

    def search(codes: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(codes) or not len(asked):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        return nearest_in_block(codes, asked, k, seed, sigmas)

    keys = ["dim", "block", "query_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, FOUND)
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score")))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
