"""The passages that match a text best, by BM25 over an inverted index.

Common words would pair nearly every text with nearly every passage. They are left out of the search, not of
the score: each word's k strongest passages give every text k real scores, and words that together can't reach the
lowest of these don't look for passages. Passages found are scored in full only if they could still reach it. What is
left out can't be among the k best, so results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tuneval.operators.ranking import top_k

# Term saturation and length normalisation of the score.
K1 = 1.2
B = 0.75
SCORE_PLACES = 6


def words_of(text: str) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.lower)


def best_passages(texts: DataFrame, passages: DataFrame, k: int) -> DataFrame:
    """For each row of ``texts`` (dataset, text), its k best rows of ``passages`` (dataset, passage) in that dataset.

    Both have distinct rows. Returns dataset, text, rank from 1, passage and score; equal scores go by the smaller passage.
    Texts that share no word with a passage have no row; null and wordless ones neither match nor count.
    """
    spark = passages.sparkSession
    # Numbered in text order, so that ties are settled without the texts.
    docs = (passages.withColumn("words", words_of("passage")).where(F.size("words") > 0)
            .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "passage").sortWithinPartitions("passage")
            .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    sizes = docs.groupBy("dataset").agg(F.count("*").alias("n"), F.avg(F.size("words")).alias("mean")).checkpoint()
    counts = (docs.select("dataset", "id", F.size("words").alias("length"), F.explode("words").alias("word"))
              .groupBy("dataset", "id", "length", "word").agg(F.count("*").alias("f")))
    part = F.col("f") * (K1 + 1) / (F.col("f") + K1 * (1 - B) + K1 * B * F.col("length") / F.col("mean"))
    postings = counts.join(F.broadcast(sizes), "dataset").select("dataset", "word", "id", part.alias("part")).checkpoint()

    rarity = F.log(1 + (F.col("n") - F.col("d") + 0.5) / (F.col("d") + 0.5))
    known = (postings.groupBy("dataset", "word").agg(F.count("*").alias("d"), F.max("part").alias("top"))
             .join(F.broadcast(sizes), "dataset").select("dataset", "word", "d", rarity.alias("weight"), (rarity * F.col("top")).alias("most")))
    queries = texts.withColumn("query", F.monotonically_increasing_id()).checkpoint()
    asked = (queries.select("dataset", "query", F.explode(F.array_distinct(words_of("text"))).alias("word"))
             .join(known, ["dataset", "word"]).checkpoint())

    contribution = F.sum(F.col("weight") * F.col("part"))

    def scored(pairs: DataFrame) -> DataFrame:
        return (pairs.join(asked.select("query", "word", "weight"), "query").join(postings.select("id", "word", "part"), ["id", "word"])
                .groupBy("query", "id").agg(contribution.alias("score")))

    strongest = top_k(postings, ["dataset", "word"], [F.col("part").desc(), F.col("id")], k).drop("part", "rank")
    first = asked.join(strongest, ["dataset", "word"]).select("query", "id").distinct()
    # Scores that round to the same figure are ties, hence the margin.
    reached = (top_k(scored(first), ["query"], [F.col("score").desc(), F.col("id")], k).where(F.col("rank") == k)
               .select("query", (F.col("score") - 2 * 10.0 ** -SCORE_PLACES).alias("least")))
    of_query = Window.partitionBy("query")
    so_far = of_query.orderBy(F.col("d").desc(), "word").rowsBetween(Window.unboundedPreceding, 0)
    idle = F.col("without") < F.col("least")
    searching = (asked.join(reached, "query", "left").fillna(0.0, ["least"]).withColumn("without", F.sum("most").over(so_far))
                 .withColumn("idle", F.coalesce(F.max(F.when(idle, F.col("without"))).over(of_query), F.lit(0.0))).where(~idle))
    # What the searching words give, and the most that the others could add, must reach the same score.
    pairs = (searching.join(postings, ["dataset", "word"]).groupBy("query", "id", "least", "idle").agg(contribution.alias("part"))
             .where(F.col("part") + F.col("idle") >= F.col("least")).select("query", "id"))
    best = top_k(scored(pairs), ["query"], [F.round("score", SCORE_PLACES).desc(), F.col("id")], k)
    return (best.join(docs.select("id", "passage"), "id").join(queries, "query")
            .select("dataset", "text", "rank", "passage", "score"))
