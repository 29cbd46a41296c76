"""Stored artefacts: answer records and reports round-trip, text byte for byte."""

import json
import math

from tests.tables import gen, qa, run, score, write_tables
from tuneval.plans import reports, storage


def _tables(spark, path):
    # Made-up runs with non-ASCII text, a null judge and a case without scores.
    r = run("b", "baseline")
    r["judge"] = None
    return write_tables(
        spark, path, runs=[r],
        qa_rows=[qa(1, question="Prüfen Sie den Kühlmittelstand? 🚗 " + "x" * 120, answer="Öl­wechsel"),
                 qa(2, question=None, answer="a")],
        generations=[gen("b", 1, "Antwort mit Umlauten äöü\nund Zeilen"), gen("b", 2, None, error="e"),
                     gen("b", 3, "orphan case")],
        metric_scores=[score("b", 1, "Correctness", 0.7), score("b", 1, "AnswerRelevancyMetric", 0.12345),
                       score("b", 3, "Correctness", None, error="TimeoutError")])


def test_answers_round_trip(spark, tmp_path):
    root = _tables(spark, tmp_path / "t")
    written = {(r["run_id"], r["row_id"]): r for r in storage.write_answers(spark, root, str(tmp_path / "a")).collect()}
    assert written[("b", 1)]["generated_answer"] == "Antwort mit Umlauten äöü\nund Zeilen"
    assert written[("b", 2)]["generated_answer"] is None and written[("b", 3)]["question"] is None
    raw = "".join(p.read_text(encoding="utf-8") for p in (tmp_path / "a").rglob("*.json"))
    assert "äöü" in raw  # non-ASCII kept unescaped


def test_report_matches_summaries(spark, tmp_path):
    root = _tables(spark, tmp_path / "t")
    doc = json.loads(storage.write_report(spark, root, str(tmp_path / "r")).first()["report"])
    assert doc["judge"] is None and doc["n_samples"] == 3 and doc["n_failed"] == 1
    summary = {r["metric"]: r for r in reports.metric_summary(spark, root).collect()}
    for metric, m in doc["metrics"].items():
        assert m["avg_score"] == math.floor(summary[metric]["avg_score"] * 10000 + 0.5) / 10000
        assert m["n"] == summary[metric]["n"]
    assert [c["idx"] for c in doc["per_case"]] == [1, 2, 3]
    assert doc["per_case"][0]["scores"] == {"AnswerRelevancyMetric": 0.123, "Correctness": 0.7}
    assert len(doc["per_case"][0]["question"]) == 100 and doc["per_case"][1]["question"] == ""


def test_read_split_prunes_partitions(spark, sf001, tmp_path):
    import contextlib
    import io

    from tuneval.plans import intake
    from tuneval.sources.tables import read_split

    landed = intake.ingest_qa_dataset(spark, sf001, str(tmp_path / "ingest"))
    train = read_split(spark, str(tmp_path / "ingest" / "clean"), "train")
    assert train.count() == landed.where("valid AND split = 'train'").count()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        train.explain("formatted")
    assert "PartitionFilters: [isnotnull(split" in out.getvalue()
