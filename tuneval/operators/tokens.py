"""Token operators: encoding with offsets, response masks, and decoding completions.

Encoding and decoding need the tokenizer, so they run as Arrow-batched pandas UDFs with the
tokenizer built once per worker. Masking needs only ids, offsets and character spans, so it
is a JVM higher-order function over the arrays.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tuneval.backends import tokenizer as tok

# Code in this module runs inside Python workers; pickle it by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IGNORE_LABEL = -100
DEFAULT_MAX_LEN = 1024

ENCODED = T.StructType([
    T.StructField("input_ids", T.ArrayType(T.IntegerType())),
    T.StructField("offsets", T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
    T.StructField("n_tokens", T.IntegerType()),
    T.StructField("truncated", T.BooleanType()),
])


def encode_column(text: Column, spec: tok.TokenizerSpec, max_len: int = DEFAULT_MAX_LEN) -> Column:
    """Struct of input_ids, offsets (character spans), n_tokens (before truncation) and truncated."""
    @F.pandas_udf(ENCODED)
    def encode(texts: pd.Series) -> pd.DataFrame:
        t = tok.load(spec)
        present = [x for x in texts if x is not None]
        encoded = iter(t.encode(present))
        rows = []
        for x in texts:
            if x is None:
                rows.append({"input_ids": None, "offsets": None, "n_tokens": None, "truncated": None})
                continue
            ids, offsets = next(encoded)
            rows.append({"input_ids": list(ids[:max_len]),
                         "offsets": [{"start": a, "end": b} for a, b in offsets[:max_len]],
                         "n_tokens": len(ids), "truncated": len(ids) > max_len})
        return pd.DataFrame(rows, columns=[f.name for f in ENCODED.fields])

    return encode(text)


def tokenize(df: DataFrame, text_col: str, spec: tok.TokenizerSpec, max_len: int = DEFAULT_MAX_LEN) -> DataFrame:
    """Add input_ids, offsets, n_tokens and truncated for ``text_col``."""
    enc = encode_column(F.col(text_col), spec, max_len)
    return (df.withColumn("_enc", enc)
            .select("*", *[F.col(f"_enc.{f.name}").alias(f.name) for f in ENCODED.fields]).drop("_enc"))


def mask_labels(start: Column, end: Column) -> Column:
    """Labels: a token's id when its first character lies in [start, end), else the ignore label."""
    pairs = F.arrays_zip(F.col("input_ids").alias("id"), F.col("offsets").alias("o"))
    return F.transform(pairs, lambda p: F.when((p["o"]["start"] >= start) & (p["o"]["start"] < end), p["id"])
                       .otherwise(F.lit(IGNORE_LABEL)))


def response_cut_off() -> Column:
    """True when no token of the response survived truncation."""
    return ~F.exists("labels", lambda label: label != F.lit(IGNORE_LABEL))
