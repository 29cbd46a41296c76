"""Strict JSON checks for judge replies and checkpoint lines.

Spark's JSON readers are lenient in ways that matter here: they ignore text after the first
value, and the VARIANT parser cannot tell ``1`` from ``1.0``. The rules these tables need are
strict (exactly one JSON value, a JSON integer index, numbers that are not strings), so the
check is a small Arrow-batched pandas UDF around Python's ``json`` module. Spark still
partitions, shuffles and aggregates the rows; only the per-value parse runs in Python.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tuneval.functions.text import LF, WHITESPACE

# The reply schemas a judge request may ask for, and the verdict words a 'verdicts' reply may use.
SCORE_SCHEMA = "score"
VERDICTS_SCHEMA = "verdicts"
STATEMENTS_SCHEMA = "statements"
VERDICT_WORDS = ("yes", "no", "idk")
SCORE_MIN, SCORE_MAX = 0, 10

_LONG_MIN, _LONG_MAX = -(1 << 63), (1 << 63) - 1

# The UDFs below run in Python workers. Pickling this module's functions by value lets
# workers run them without the package being installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _loads(text: str, allow_control_chars: bool):
    """Exactly one standard JSON value; NaN and Infinity are not JSON."""
    return json.loads(text, strict=not allow_control_chars, parse_constant=_reject_constant)


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def meets_schema(value, schema_name: str) -> bool:
    """Whether a parsed reply has the shape the request asked for. Extra members are allowed."""
    if not isinstance(value, dict):
        return False
    if schema_name == SCORE_SCHEMA:
        s = value.get("score")
        return (_is_number(s) and SCORE_MIN <= s <= SCORE_MAX
                and isinstance(value.get("reason"), str))
    if schema_name == VERDICTS_SCHEMA:
        items = value.get("verdicts")
        return isinstance(items, list) and all(
            isinstance(i, dict) and isinstance(i.get("verdict"), str) and i["verdict"] in VERDICT_WORDS
            for i in items)
    if schema_name == STATEMENTS_SCHEMA:
        items = value.get("statements")
        return isinstance(items, list) and all(isinstance(i, str) for i in items)
    return False


def check_reply(extracted: str | None, schema_name: str | None) -> dict:
    """Parse one extracted reply (raw control characters allowed inside strings) and check it."""
    out = {"parses": None, "repaired": None, "schema_ok": None, "score": None, "n_items": None,
           "n_yes": None}
    if extracted is None:
        return out
    try:
        value = _loads(extracted, allow_control_chars=True)
    except (ValueError, RecursionError):
        out.update(parses=False, repaired=extracted, schema_ok=False)
        return out
    out["parses"] = True
    out["repaired"] = _json_text(value)
    if schema_name is not None:
        ok = meets_schema(value, schema_name)
        out["schema_ok"] = ok
        if ok and schema_name == SCORE_SCHEMA:
            out["score"] = _double(value["score"])
        if ok and schema_name == VERDICTS_SCHEMA:
            out["n_items"] = len(value["verdicts"])
            out["n_yes"] = sum(1 for i in value["verdicts"] if i["verdict"] == "yes")
        if ok and schema_name == STATEMENTS_SCHEMA:
            out["n_items"] = len(value["statements"])
    return out


def _json_text(value) -> str:
    """JSON without escapes, except where the value holds half of a surrogate pair, as from a cut emoji."""
    text = json.dumps(value, ensure_ascii=False)
    return text if text == _encodable(text) else json.dumps(value)


def _encodable(text: str) -> str:
    return text.encode("utf-8", "replace").decode("utf-8")


def _double(number: int | float) -> float | None:
    """The number as a double; None for integers beyond its range."""
    try:
        return float(number)
    except OverflowError:
        return None


REPLY_CHECK = T.StructType([
    T.StructField("parses", T.BooleanType()),
    T.StructField("repaired", T.StringType()),
    T.StructField("schema_ok", T.BooleanType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("n_items", T.LongType()),
    T.StructField("n_yes", T.LongType()),
])


@F.pandas_udf(REPLY_CHECK)
def _reply_check_udf(extracted: pd.Series, schema_name: pd.Series) -> pd.DataFrame:
    rows = [check_reply(None if pd.isna(e) else e, None if pd.isna(s) else s)
            for e, s in zip(extracted, schema_name)]
    frame = pd.DataFrame(rows, columns=[f.name for f in REPLY_CHECK.fields])
    for name in ("n_items", "n_yes"):
        frame[name] = frame[name].astype("Int64")
    return frame


def reply_check(extracted: Column | str, schema_name: Column | str) -> Column:
    """Struct of parses, repaired, schema_ok, score, n_items and n_yes for one extracted reply."""
    e = F.col(extracted) if isinstance(extracted, str) else extracted
    s = F.col(schema_name) if isinstance(schema_name, str) else schema_name
    return _reply_check_udf(e, s)


def parse_checkpoint_line(line: str | None) -> dict:
    """One progress line: usable when it is exactly one JSON object whose idx is a JSON integer.

    Members of its ``scores`` object whose value is a JSON number become scores; strings,
    booleans, nulls and other values are ignored.
    """
    out = {"usable": False, "idx": None, "scores": None}
    if line is None:
        return out
    try:
        value = _loads(line, allow_control_chars=False)
    except (ValueError, RecursionError):
        return out
    if not isinstance(value, dict):
        return out
    idx = value.get("idx")
    if not (isinstance(idx, int) and not isinstance(idx, bool) and _LONG_MIN <= idx <= _LONG_MAX):
        return out
    scores = value.get("scores")
    numeric = {}
    if isinstance(scores, dict):
        numeric = {_encodable(k): _double(v) for k, v in scores.items() if _is_number(v) and _double(v) is not None}
    return {"usable": True, "idx": idx, "scores": numeric}


CHECKPOINT_LINE = T.StructType([
    T.StructField("usable", T.BooleanType()),
    T.StructField("idx", T.LongType()),
    T.StructField("scores", T.MapType(T.StringType(), T.DoubleType())),
])


@F.pandas_udf(CHECKPOINT_LINE)
def _checkpoint_line_udf(line: pd.Series) -> pd.DataFrame:
    rows = [parse_checkpoint_line(None if pd.isna(x) else x) for x in line]
    frame = pd.DataFrame(rows, columns=["usable", "idx", "scores"])
    frame["idx"] = frame["idx"].astype("Int64")
    return frame


def checkpoint_line(line: Column | str) -> Column:
    """Struct of usable, idx and scores (map of metric to numeric score) for one raw line."""
    return _checkpoint_line_udf(F.col(line) if isinstance(line, str) else line)


class _Written(str):
    """A JSON number as it is written."""


def _is_filled(value) -> bool:
    return float(value) != 0 if isinstance(value, _Written) else bool(value)


def _as_text(value) -> str:
    """A JSON value as plain text: strings and numbers as they are, a list's items stripped, a line each."""
    if value is None:
        return ""
    if isinstance(value, str):
        return _encodable(value)
    if isinstance(value, list):
        return LF.join(_as_text(v).strip(WHITESPACE) for v in value if v is not None and v != "")
    return _json_text(value)


def parse_record(record: str | None) -> dict:
    """The members of a record that is exactly one JSON object: their texts, and which are filled.

    Null, '', 0, false and empty lists and objects are not filled.
    """
    try:
        value = json.loads(record or "", parse_int=_Written, parse_float=_Written, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        value = None
    if not isinstance(value, dict):
        return {"readable": False, "texts": None, "filled": None}
    return {"readable": True, "texts": {_encodable(k): _as_text(v) for k, v in value.items()},
            "filled": [_encodable(k) for k, v in value.items() if _is_filled(v)]}


RECORD_FIELDS = T.StructType([
    T.StructField("readable", T.BooleanType()),
    T.StructField("texts", T.MapType(T.StringType(), T.StringType())),
    T.StructField("filled", T.ArrayType(T.StringType())),
])


@F.pandas_udf(RECORD_FIELDS)
def _record_fields_udf(record: pd.Series) -> pd.DataFrame:
    rows = [parse_record(None if pd.isna(r) else r) for r in record]
    return pd.DataFrame(rows, columns=RECORD_FIELDS.fieldNames())


def record_fields(record: Column | str) -> Column:
    """Struct of readable, texts (map of member to text) and filled (names) for one raw record."""
    return _record_fields_udf(F.col(record) if isinstance(record, str) else record)
