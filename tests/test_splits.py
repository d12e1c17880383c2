"""Tests that random splits meet their size guarantees, are uniform, and depend only on the ids and seed."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import batched, pairwise, product
from math import sqrt

import pytest

from emberlens.operators import splits
from emberlens.operators.splits import StratifiedSplit, draw
from emberlens.plans.splits import (
    approx_stable_holdout,
    stratified_folds,
    stratified_holdout,
)
from emberlens.sources.tables import read_responses
from tests.comparison import collect_rows


def collect_sorted_by_id(df):
    return sorted(collect_rows(df), key=lambda row: row["employee_id"])


def assert_uniform_split(flags):
    for chunk in batched(flags, len(flags) // 10 + 1):
        assert abs(sum(chunk) / len(chunk) - 0.2) <= 2.5 / sqrt(len(chunk))


@pytest.mark.parametrize("counts_per_pass", [16, 1 << 14])
def test_folds_from_cut_points_match_full_sort(spark, monkeypatch, counts_per_pass):
    monkeypatch.setattr(splits, "_COUNTS_PER_PASS", counts_per_pass)
    label_expr = "CASE WHEN id = 0 THEN 'alone' WHEN abs(id) < 3 THEN 'few' WHEN id % 3 = 0 THEN 'third' ELSE 'most' END"
    df = spark.range(-2000, 3000).selectExpr(
        "id AS employee_id", f"{label_expr} AS label"
    )
    split = StratifiedSplit.fit(df, Fraction(1, 5), folds=3, seed=7)
    assigned = collect_rows(
        split.assign(df)
        .selectExpr("*", f"{draw('employee_id', 7)} AS draw")
        .orderBy("draw")
    )

    for label, size in split.sizes.items():
        n_holdout, n_train = size // 5, size - size // 5
        expected = [0] * n_holdout + [
            f + 1
            for f in range(3)
            for _ in range(n_train * (f + 1) // 3 - n_train * f // 3)
        ]
        assert [row["fold"] for row in assigned if row["label"] == label] == expected
        assert split.class_sizes_in([0, 2])[label] == expected.count(
            0
        ) + expected.count(2)


def test_duplicate_ids_are_rejected(spark):
    with pytest.raises(ValueError, match="unique ids"):
        StratifiedSplit.fit(
            spark.range(50).selectExpr("1L AS employee_id", "'Low' AS label")
        )


def test_holdout_randomly_samples_20_percent_of_each_level(spark, larger_dir):
    rows = collect_sorted_by_id(stratified_holdout(spark, larger_dir))
    holdout_counts = Counter(row["label"] for row in rows if row["is_holdout"])
    assert holdout_counts == {
        label: size // 5
        for label, size in Counter(row["label"] for row in rows).items()
    }
    assert_uniform_split([row["is_holdout"] for row in rows])
    assert rows != collect_sorted_by_id(stratified_holdout(spark, larger_dir, seed=1))


def test_folds_are_balanced_and_not_round_robin(spark, larger_dir):
    rows = collect_sorted_by_id(stratified_folds(spark, larger_dir))
    for label in {row["label"] for row in rows}:
        sizes = Counter(row["fold"] for row in rows if row["label"] == label)
        assert sorted(sizes) == [1, 2, 3, 4, 5]
        assert max(sizes.values()) - min(sizes.values()) <= 1
    for fold in range(1, 6):
        assert_uniform_split([row["fold"] == fold for row in rows])
    assert_uniform_split(
        [row["fold"] == next_row["fold"] for row, next_row in pairwise(rows)]
    )


@pytest.mark.parametrize(
    "job", [stratified_holdout, stratified_folds, approx_stable_holdout]
)
def test_common_job_roles_are_split_proportionally(spark, larger_dir, job):
    role_by_id = dict(
        read_responses(spark, larger_dir).select("employee_id", "job_role").collect()
    )
    splits_by_role = defaultdict(list)
    for row in collect_sorted_by_id(job(spark, larger_dir)):
        splits_by_role[role_by_id[row["employee_id"]]].append(
            row["fold" if job is stratified_folds else "is_holdout"]
        )
    common_role_splits = [
        assignments
        for assignments in splits_by_role.values()
        if len(assignments) >= 100
    ]
    assert len(common_role_splits) > 5
    for assignments, split in product(
        common_role_splits, range(1, 6) if job is stratified_folds else [True]
    ):
        assert abs(assignments.count(split) / len(assignments) - 0.2) <= 2.5 / sqrt(
            len(assignments)
        )
