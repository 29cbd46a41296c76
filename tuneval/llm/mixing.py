"""Mixing sources to target weights: token budgets over a tree of domains, languages and sources.

A budget flows down the tree in proportion to the weights. A branch that hasn't enough tokens
takes what it has; the rest goes to its siblings first, and further up only when they are
exhausted too. Each source then fills its budget from seeded epochs: whole passes over its
documents, and of the last pass the documents that come first in a seeded order.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tuneval.llm.tables import land, read_table, text_or_empty, with_ids

WORD = r"[^\x20\x09-\x0D]+"
#: Target weights of languages among each other, and of sources within each language; 1 where none is given.
LANGUAGES = {"en": 3, "de": 2, "fr": 2}
SOURCES = {"src0": 2, "src1": 0.5}


def share_out(branches: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` among its branches by ``weight``, none above its ``capacity``.

    In order of capacity per weight, a branch is exhausted if the level at which it runs dry costs
    no more than the budget; the others share what is left by weight.
    """
    order = Window.partitionBy(*parent).orderBy("level", "name")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy(*parent)
    return (branches.withColumn("level", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")))
            .where("level is not null")
            .withColumn("cost", F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
                        + F.col("level") * F.sum("weight").over(after))
            .withColumn("dry", F.col("cost") <= F.col("budget"))
            .withColumn("left", F.col("budget") - F.coalesce(F.sum(F.when(F.col("dry"), F.col("capacity"))).over(whole), F.lit(0.0)))
            .withColumn("open", F.sum(F.when(~F.col("dry"), F.col("weight"))).over(whole))
            .withColumn("share", F.when(F.col("dry"), F.col("capacity")).otherwise(F.col("left") * F.col("weight") / F.col("open"))))


def source_budgets(sources: DataFrame, path: Sequence[str], total: float, max_epochs: float,
                   weights: dict[tuple[str | None, ...], float]) -> DataFrame:
    """The budget in tokens of each leaf of the tree; ``sources`` has its path and its ``tokens``."""
    spark = sources.sparkSession
    named = [(len(k), "\0".join("" if p is None else "=" + p for p in k), float(w)) for k, w in weights.items()]
    # From an Arrow table, since rows of a list would start Python workers of their own in every executor.
    schema = pa.schema({"depth": pa.int32(), "place": pa.string(), "given": pa.float64()})
    table = spark.createDataFrame(pa.Table.from_pylist([dict(zip(schema.names, row)) for row in named], schema))
    place = lambda depth: F.concat_ws("\0", *(F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in path[:depth]))
    # What a weight of 0 leaves out can't fill the budget of the branches above it.
    for depth in range(1, len(path) + 1):
        unused = [name for at, name, w in named if at == depth and w <= 0]
        sources = sources.where(~place(depth).isin(unused)) if unused else sources
    budgets = None
    for depth in range(1, len(path) + 1):
        parent = list(path[:depth - 1])
        level = (sources.groupBy(*path[:depth]).agg((F.sum("tokens") * max_epochs).cast("double").alias("capacity"))
                 .withColumn("place", place(depth)).withColumn("up", place(depth - 1) if parent else F.lit(""))
                 .join(table.where(F.col("depth") == depth).select("place", "given"), "place", "left")
                 .withColumn("weight", F.coalesce("given", F.lit(1.0))).withColumn("name", F.col("place")))
        level = level.withColumn("budget", F.lit(float(total))) if budgets is None else level.join(budgets, "up")
        budgets = share_out(level, ["up"]).select(*path[:depth], F.col("place").alias("up"), F.col("share").alias("budget"))
        if depth < len(path):
            budgets = budgets.select("up", "budget")
    return budgets.drop("up")


def mix_sources(docs: DataFrame, path: Sequence[str] = ("domain", "lang", "source"), total: float | None = None,
                fraction: float = 1.0, max_epochs: int = 4, seed: int = 11,
                weights: dict[tuple[str | None, ...], float] | None = None, buckets: int = 1024) -> DataFrame:
    """How often to use each document so that the corpus has the wanted shares of tokens.

    ``path`` names the columns of the tree from its top; ``weights`` gives the weight of a branch
    among its siblings by its path, as in ``{("web",): 2, ("web", "en"): 3}``, 1 where it has none.
    The budget is ``total`` tokens, else ``fraction`` of all there are. A token is a word. No
    document is used more than ``max_epochs`` times, and a weight of 0 leaves a branch out.

    Returns ``doc_id``, the path, ``tokens``, ``source_budget`` (tokens), and ``copies``. The last
    document of a source may exceed its budget by less than its own length. Null values of the
    path form a branch of their own; null and empty texts have no tokens and are used as often as
    the full passes of their source. Equal rows get the same number of copies.
    """
    words = land(docs.select("doc_id", *path, F.regexp_count(text_or_empty("text"), F.lit(WORD)).cast("long").alias("tokens")), "document_words")
    sources = land(words.groupBy(*path).agg(F.sum("tokens").alias("tokens")), "source_words")
    if total is None:
        total = fraction * (sources.agg(F.sum("tokens")).first()[0] or 0)
    budgets = source_budgets(sources, path, total, max_epochs, weights or {})
    same = lambda a, b: [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in path]
    leaf = land(sources.alias("s").join(budgets.alias("b"), same("s", "b"), "left")
                .select(*(F.col(f"s.{c}") for c in path), F.col("s.tokens").alias("all_tokens"),
                        F.coalesce("b.budget", F.lit(0.0)).alias("source_budget"))
                .withColumn("passes", F.when(F.col("all_tokens") > 0, F.floor(F.col("source_budget") / F.col("all_tokens") + 1e-9)).otherwise(F.lit(0)))
                .withColumn("rest", F.greatest(F.col("source_budget") - F.col("passes") * F.col("all_tokens"), F.lit(0.0)))
                .withColumn("leaf", F.xxhash64(*path)), "source_budgets")
    placed = (words.alias("s").join(leaf.alias("b"), same("s", "b"))
              .select("s.doc_id", *(F.col(f"s.{c}") for c in path), "s.tokens", "b.source_budget", "b.passes", "b.rest", "b.leaf",
                      F.xxhash64(F.lit(seed), F.col("b.passes"), F.col("s.doc_id")).alias("order")))
    return prefix_of_pass(placed, buckets).select("doc_id", *path, "tokens", "source_budget", "copies")


def prefix_of_pass(placed: DataFrame, buckets: int) -> DataFrame:
    """Add the part of the last pass: documents in ``order`` until ``rest`` tokens are reached.

    The order is cut into buckets, whose sums say where the budget ends. Only the documents of
    that bucket are ranked, so no task gets a whole source.
    """
    placed = placed.withColumn("bucket", F.pmod(F.col("order"), F.lit(buckets)))
    upto = Window.partitionBy("leaf").orderBy("bucket")
    sums = (placed.where("rest > 0").groupBy("leaf", "bucket").agg(F.sum("tokens").alias("here"))
            .withColumn("before", F.sum("here").over(upto) - F.col("here")))
    placed = placed.join(sums.select("leaf", "bucket", "before", "here"), ["leaf", "bucket"], "left")
    edge = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("here") > F.col("rest"))
    ranked = Window.partitionBy("leaf", "bucket").orderBy("order", "doc_id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = placed.where(edge).withColumn("upto", F.sum("tokens").over(ranked))
    inside = inside.withColumn("more", F.col("before") + F.col("upto") - F.col("tokens") < F.col("rest")).drop("upto")
    others = placed.where(~F.coalesce(edge, F.lit(False))).withColumn("more", F.coalesce(F.col("before") + F.col("here") <= F.col("rest"), F.lit(False)))
    return inside.unionByName(others).withColumn("copies", (F.col("passes") + F.col("more").cast("int")).cast("int"))


def draw_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as ``mix_sources`` wants them, with all their columns."""
    copies = land(mix_sources(docs, **options).where("copies != 1").select("doc_id", "copies").distinct(), "document_copies")
    used = with_ids(docs, land(copies.where("copies = 0").select("doc_id"), "unused_documents"), "left_anti")
    repeated = copies.where("copies > 1").withColumn("repeat__", F.sequence(F.lit(2), F.col("copies"))).drop("copies")
    again = with_ids(used, land(repeated.select("doc_id"), "repeated_documents")).join(repeated, "doc_id")
    return used.select(*docs.columns).unionByName(again.withColumn("repeat__", F.explode("repeat__")).select(*docs.columns))


def by_domain(docs: DataFrame) -> DataFrame:
    """Documents with their ``domain``: the column that they have, else the family of the source, without its number."""
    if "domain" in map(str.lower, docs.columns):
        return docs
    return docs.withColumn("domain", F.regexp_replace("source", r"\d+$", ""))


def target_weights(docs: DataFrame) -> dict[tuple[str | None, ...], float]:
    """``LANGUAGES`` and ``SOURCES`` as weights of the branches that the documents have."""
    named = F.when(F.col("source").isin(*SOURCES), F.col("source")).alias("source")
    branches = [tuple(r) for r in docs.select("domain", "lang", named).distinct().collect()]
    return ({(domain, lang): LANGUAGES[lang] for domain, lang, _ in branches if lang in LANGUAGES}
            | {branch: SOURCES[branch[2]] for branch in branches if branch[2] in SOURCES})


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document is used when languages, and the sources of each, have their target weights."""
    docs = by_domain(read_table(spark, root, "documents"))
    return mix_sources(docs, weights=target_weights(docs))
