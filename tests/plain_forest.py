"""A local, recursive Isolation Forest used as a reference for the distributed implementation."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def average_path_length(size: int) -> float:
    if size <= 2:
        return size - 1
    return 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size


def reference_scores(
    training: np.ndarray, points: np.ndarray, seed: int = 7
) -> np.ndarray:
    """Score `points` with an independently trained forest of 100 trees."""
    rng = np.random.default_rng(seed)
    sample_size = min(256, len(training))
    path_lengths = np.zeros(len(points))

    def accumulate_path_lengths(
        sample: np.ndarray, indices: np.ndarray, depth: int
    ) -> None:
        splittable_features = [
            i for i in range(sample.shape[1]) if np.ptp(sample[:, i]) > 0
        ]
        if depth == math.ceil(math.log2(sample_size)) or not splittable_features:
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        split = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        accumulate_path_lengths(
            sample[sample[:, feature] <= split],
            indices[points[indices, feature] <= split],
            depth + 1,
        )
        accumulate_path_lengths(
            sample[sample[:, feature] > split],
            indices[points[indices, feature] > split],
            depth + 1,
        )

    for _ in range(100):
        accumulate_path_lengths(
            rng.choice(training, sample_size, replace=False), np.arange(len(points)), 0
        )
    return -(2 ** (-path_lengths / 100 / average_path_length(sample_size)))


def assert_close_to_reference_forest(
    scores: pd.Series, training: pd.DataFrame, points: pd.DataFrame
):
    """Assert that scores are close to the reference in value and rank; forests never match exactly."""
    expected = pd.Series(
        reference_scores(training.to_numpy(), points.to_numpy()), points.index
    )
    assert scores.between(-1, 0).all()
    assert (scores - expected).abs().mean() <= 0.02
    assert scores.rank().corr(expected.rank()) >= 0.9
