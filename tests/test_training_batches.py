"""Batches against a plain pass over the same training text, and the laws they must keep."""

import os

import pytest

from tests.test_plans import plan_text
from tuneval.plans import sft
from tuneval.sources.tables import Tables


def plain_batches(rows, batch, accumulation, block):
    by_dataset = {}
    for r in rows:
        if r.split == "train":
            by_dataset.setdefault(r.dataset, []).append((r.position, min(len(r.text) // 4, 1024), r.row_id))
    out = set()
    for dataset, items in by_dataset.items():
        items.sort()
        taken = 0
        for start in range(0, len(items), block):
            ordered = sorted(items[start:start + block], key=lambda x: (-x[1], x[0]))
            for at in range(0, len(ordered), batch):
                part = ordered[at:at + batch]
                out.add((dataset, taken, taken // accumulation, tuple(x[2] for x in part), part[0][1], sum(part[0][1] - x[1] for x in part)))
                taken += 1
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_batches_equal_a_plain_pass(spark, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    t = Tables(spark, root)
    text = sft.sft_text(t.qa_rows, t.chat_templates).collect()
    for settings in ({}, {"batch": 3, "accumulation": 2, "block": 21}):
        got = sft.training_batches(spark, root, **settings).collect()
        want = plain_batches(text, settings.get("batch", 4), settings.get("accumulation", 4), settings.get("block", 800))
        assert {(r.dataset, r.batch, r.step, tuple(r.row_ids), r.max_length, r.padding) for r in got} == want and len(got) == len(want)
    steps = {}
    for r in sft.training_batches(spark, root).collect():
        steps.setdefault(r.dataset, set()).add(r.step)
    plan = {r.dataset: r.total_steps for r in sft.training_plan(spark, root).collect() if r.total_steps}
    assert {d: len(s) for d, s in steps.items()} == plan


def test_blocks_hold_whole_batches(spark, sf001):
    with pytest.raises(ValueError, match="cut into batches"):
        sft.training_batches(spark, sf001, batch=3, block=100)


def test_positions_are_ranked_without_texts(spark, sf001):
    positions = sft.train_positions(Tables(spark, sf001).qa_rows)
    assert positions.columns == ["row_id", "position"] and "question" not in plan_text(positions)
