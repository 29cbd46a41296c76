"""Intervals of the change in correctness against samples drawn one by one."""

import numpy as np
import pytest

from tests.tables import run, score, write_tables
from tuneval.plans.certainty import case_gains, resampled_means, verdict_certainty
from tuneval.sources.tables import Tables


@pytest.fixture(scope="module")
def gains():
    """Made-up gains: many cases, few, a single one, and cases that all gain the same."""
    rng = np.random.default_rng(8)
    return {"many": rng.choice([-0.2, 0, 0.1, 0.4], 400), "some": rng.choice([-0.5, 0.3], 40), "one": np.array([0.123]), "same": np.full(5, 0.07)}


def test_certainty(spark, tmp_path, gains):
    runs = [run("b", "baseline")] + [run(r, "tuned", "b") for r in [*gains, "unscored"]]
    scores = [score("b", i, "Correctness", 0.5) for i in range(400)]
    scores += [score(r, i, "Correctness", 0.5 + float(g)) for r, own in gains.items() for i, g in enumerate(own)]
    root = write_tables(spark, tmp_path, runs=runs, metric_scores=scores + scores[:50])
    got = {r.run_id: r for r in verdict_certainty(spark, root).collect()}
    assert set(got) == set(gains)
    rng = np.random.default_rng(9)
    for name, own in gains.items():
        r = got[name]
        means = rng.choice(own, (20_000, len(own))).mean(axis=1)
        low, high = np.quantile(means, [0.025, 0.975])
        assert r.n_cases == len(own) and r.change == pytest.approx(own.mean())
        assert own.min() - 1e-12 <= r.low <= r.high <= own.max() + 1e-12 and 0 <= r.certainty <= 1
        assert abs(r.low - low) <= 0.1 * (high - low) + 1e-9 and abs(r.high - high) <= 0.1 * (high - low) + 1e-9

    table = case_gains(Tables(spark, root))
    one, other = (sorted(map(tuple, resampled_means(t, 50, 42).collect())) for t in (table.repartition(1), table.repartition(7, "row_id")))
    assert one == other != sorted(map(tuple, resampled_means(table, 50, 43).collect()))
