"""JSON arrays read in small byte ranges equal the same files parsed whole."""

import json
import random

from pyspark.sql import types as T

from tuneval.sources.json_arrays import read_json_arrays

RECORD = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("inner", T.ArrayType(T.MapType(T.StringType(), T.StringType())))])
FOLDER = T.StructType([T.StructField("run_id", T.StringType())])


def test_ranges_may_start_anywhere(spark, tmp_path):
    # Made-up texts full of what could be mistaken for structure.
    rng = random.Random(3)
    bits = ["{", "}", "},{", '"', "\\", '\\"', "[", "]", "\n", "\r\n", " ", "é", "\U0001f697", "word", '{"id": 1}', ""]
    text = lambda: "".join(rng.choices(bits, k=rng.randint(0, 40)))
    want = {}
    for run, size in {"a": 400, "007": 1, "none": 0, "b": 60}.items():
        records = [{"id": i, "text": text() or None, "inner": [{"k": text()} for _ in range(rng.randint(0, 3))]} for i in range(size)]
        folder = tmp_path / f"run_id={run}"
        folder.mkdir()
        (folder / "part.txt").write_text(json.dumps(records, ensure_ascii=run == "b", indent=2 if run == "b" else None) + "\n" * (run == "b"),
                                         encoding="utf-8", newline="")
        want |= {(run, i): (r["id"], r["text"], r["inner"]) for i, r in enumerate(records)}
    sizes = {"spark.sql.files.maxPartitionBytes": "1500", "spark.sql.files.openCostInBytes": "0"}
    old = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 30
        rows = read_json_arrays(spark, str(tmp_path), RECORD, FOLDER).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert len(rows) == len(want)
    assert {(r.run_id, r.idx): (r.id, r.text, r.inner) for r in rows} == want
