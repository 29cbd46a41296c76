"""Write small made-up tables in the library's layout (<root>/<name>.parquet) for tests."""

import datetime as dt

from tuneval.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 10, 1, 12, 0, 0)


def write_tables(spark, root, **tables) -> str:
    """Write every known table under ``root``: the given rows (dicts), others empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return str(root)


def run(run_id, kind="tuned", baseline=None, threshold=0.7, dataset="ds", rubric="rb1"):
    return {"run_id": run_id, "kind": kind, "model": "m", "dataset": dataset, "split": "golden_eval",
            "judge": "j", "threshold": threshold, "rubric_hash": rubric, "baseline_run_id": baseline,
            "started_at": T0, "max_new_tokens": 256, "sample_n": 54}


def gen(run_id, row_id, answer="an answer", t=0, error=None, new_tokens=10):
    return {"run_id": run_id, "row_id": row_id, "generated_answer": answer, "prompt_tokens": 5,
            "new_tokens": new_tokens, "finished_at": T0 + dt.timedelta(seconds=t), "error": error}


def score(run_id, row_id, metric, value, attempt=1, error=None):
    return {"run_id": run_id, "row_id": row_id, "metric": metric, "score": value, "error": error,
            "attempt": attempt, "scored_at": T0, "rubric_hash": None}


def qa(row_id, question="q?", answer="a.", split="golden_eval", dataset="ds", context=None, category="brakes"):
    return {"row_id": row_id, "dataset": dataset, "split": split, "category": category, "question": question,
            "answer": answer, "context": context, "source_file": "f", "ingested_at": T0}


def call(request_id, attempt, ts_s, judge="j", tokens=100, reply="{}", error=None, schema="score",
         prompt_chars=400, max_tokens=1024, run_id="r", row_id=1, metric="Correctness"):
    return {"request_id": request_id, "attempt": attempt, "run_id": run_id, "row_id": row_id, "metric": metric,
            "purpose": schema or "reason", "judge": judge, "ts": T0 + dt.timedelta(seconds=ts_s),
            "logged_at": T0 + dt.timedelta(seconds=ts_s), "prompt_chars": prompt_chars, "max_tokens": max_tokens,
            "tokens": tokens, "schema_name": schema, "reply": reply, "error": error}
