"""Feature drift: distances against the exact ones, planted shifts and empty sides."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from basketry.operators import drift
from basketry.settings import SCALED

KINDS = {
    0: lambda rng, n, shift: rng.normal(shift, 1, n),
    1: lambda rng, n, shift: rng.integers(0, 4, n) + 2 * shift,
    2: lambda rng, n, shift: np.where(rng.random(n) < 0.3 + shift, 0.0, rng.exponential(size=n)),
}


def rows(spark, seed, count, shift):
    rng = np.random.default_rng(seed)
    frame = pd.DataFrame({name: KINDS[n % 3](rng, count, shift).astype(float) for n, name in enumerate(SCALED)})
    return frame, spark.createDataFrame(frame, ", ".join(f"{name} double" for name in SCALED))


def exact_distance(left, right):
    points = np.union1d(left, right)
    return max(abs(np.searchsorted(np.sort(left), points, "right") / len(left) - np.searchsorted(np.sort(right), points, "right") / len(right)))


@pytest.mark.parametrize("shift", [0.0, 0.5])
def test_distance_is_exact_within_a_hundredth(spark, shift):
    (old, train), (new, serve) = rows(spark, 1, 30_000, 0.0), rows(spark, 2, 20_000, shift)
    summaries = drift.summarise(train), drift.summarise(serve.repartition(7))
    report, swapped = drift.drift_report(*summaries).collect(), drift.drift_report(*summaries[::-1]).collect()
    assert [f"{row.feature}_scaled" for row in report] == list(SCALED)
    for row, back, name in zip(report, swapped, SCALED, strict=True):
        assert (row.training_rows, row.serving_rows) == (30_000, 20_000)
        assert row.distance == pytest.approx(exact_distance(old[name], new[name]), abs=0.01)
        assert row.mean_shift == pytest.approx(new[name].mean() - old[name].mean(), abs=1e-9)
        assert back.distance == pytest.approx(row.distance, abs=0.01) and back.mean_shift == pytest.approx(-row.mean_shift)
        assert (row.distance > 0.1) == (shift > 0)


def test_equal_and_empty_sides(spark):
    _, train = rows(spark, 1, 500, 0.0)
    summary = drift.summarise(train)
    assert all(row.distance < 0.01 and row.mean_shift == 0 for row in drift.drift_report(summary, summary).collect())
    report = drift.drift_report(summary, drift.summarise(train.limit(0))).collect()
    assert {tuple(row)[1:] for row in report} == {(500, 0, None, None)}
