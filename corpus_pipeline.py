"""A training corpus from raw documents: good, unique, mixed to target weights, and packed.

``STAGES`` lists the steps in order. Each is a function of ``(spark, docs, root)``, where ``root``
holds the other tables; all but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tuneval.llm.exact_dedup import drop_exact_copies
from tuneval.llm.mixing import by_domain, draw_mix, target_weights
from tuneval.llm.near_duplicates import drop_near_copies
from tuneval.llm.packing import pack_documents
from tuneval.llm.quality import drop_poor_documents
from tuneval.llm.tables import land, read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labelled ones."""
    return drop_poor_documents(docs, read_table(spark, root, "labels"))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest id."""
    return drop_exact_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents that share 80 % of their runs of five words, keep the one with the smallest id."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Draw as many words as there are, so that languages, and the sources of each, come close to their target weights.

    What branches above their share give up goes to the others, whose documents are used up to four times.
    """
    placed = by_domain(docs)
    return draw_mix(placed, weights=target_weights(placed), fraction=1.0, max_epochs=4).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of length 1024 as pieces of documents, with their ids."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_of_equal),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources to target weights", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each stage's output is written first."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
