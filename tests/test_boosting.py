"""Tests for boosted trees, using synthetic checkerboard data that is not linearly separable."""

from dataclasses import replace
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from emberlens.learning import boosting
from emberlens.learning.blocks import MAX_BINS


def make_labelled_points(count, seed):
    features = np.random.default_rng(seed).integers(0, 10, (3, count)).astype(float)
    features[2] = 1.0
    return features, np.where(features[0] > 7, 2, (features[0] > 2) ^ (features[1] > 6))


def get_trees(model):
    return [
        (np.array(splits), np.array(leaves))
        for splits, leaves in model.getOrDefault("trees")
    ]


def brute_force_best_split(bins, residuals, min_leaf_rows):
    def squared_error(split):
        sides = (
            residuals[bins[split[0]] <= split[1]],
            residuals[bins[split[0]] > split[1]],
        )
        return (
            np.inf
            if min(map(len, sides)) < min_leaf_rows
            else sum(side.var() * len(side) for side in sides)
        )

    return list(min(product(range(len(bins)), range(MAX_BINS)), key=squared_error))


@pytest.mark.parametrize("fits", [1, 100])
def test_large_table_is_partitioned_across_all_cores_without_replication(spark, fits):
    layout = boosting._PartitionLayout.of(spark, size=10**12, fits=fits)
    assert layout.lanes == 1 and layout.shards >= spark.sparkContext.defaultParallelism
    assert 10**12 / layout.blocks <= 20_000
