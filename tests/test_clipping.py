"""Tests comparing sigma clipping with a NumPy reference implementation."""

import numpy as np
import pyarrow as pa
import pytest

from starloom.operators.clipping import sigma_clip


def reference_sigma_clip(values: np.ndarray) -> tuple[int, int, int]:
    inliers, iterations = values, 0
    while not (
        inlier_mask := np.abs(inliers - inliers.mean()) <= 3 * inliers.std() + 1e-9
    ).all():
        inliers = inliers[inlier_mask]
        iterations = iterations + 1
    return len(inliers), len(values) - len(inliers), iterations


def test_matches_reference_for_small_and_large_low_variance_groups(spark):
    noise = np.random.default_rng(0).standard_t(4, 400_000)
    groups = {
        "tight": np.log(np.round(1e9 + noise * 100, 4)),
        "constant": np.full(50_000, 0.1),
        "single": np.ones(1),
        None: noise[:300],
    }
    names = [name for name, values in groups.items() for _ in values]
    df = spark.createDataFrame(
        pa.table({"name": names, "x": np.concatenate([*groups.values()])})
    )
    actual = {row.name: row[1:4] for row in sigma_clip(df, ["name"], "x", 3).collect()}
    assert actual == {
        name: reference_sigma_clip(values) for name, values in groups.items()
    }
    assert actual["tight"] == (389_615, 10_385, 9)


def test_rejects_threshold_below_one_standard_deviation(spark):
    with pytest.raises(ValueError, match="one deviation"):
        sigma_clip(spark.range(2), [], "id", 0.5)
