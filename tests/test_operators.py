"""Tests that compare operators with hand-calculated results, NumPy and pandas."""

from math import inf, log, nan
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from emberlens.functions.features import DERIVED_FEATURES
from emberlens.functions.sql import literal
from emberlens.operators import metrics
from emberlens.operators.correlation import compute_correlations, full_matrix_pairs
from emberlens.operators.distribution import QUARTILES, Distribution
from emberlens.operators.duplicates import deduplicate_with_counts
from emberlens.operators.feature_selection import ALL_INPUTS, select_model_inputs
from emberlens.operators.joins import build_range_predicate, lookup_join
from emberlens.operators.ordering import top_rows, with_position
from emberlens.operators.outliers import Fences
from emberlens.plans.features import derive_features
from emberlens.schema import MODEL_CATEGORICALS
from emberlens.sources.tables import read_responses, read_table
from emberlens.workspace import (
    SizedTable,
    collect_bounded,
    run_concurrently,
    releasing_stages,
    get_shared_folder,
    create_small_df,
    stage,
)
from tests import made_up
from tests.comparison import collect_rows


@pytest.mark.parametrize(
    ("answers", "expected"),
    [
        (
            {"work_hours_per_week": 50, "sleep_hours_per_night": 0.5},
            {"work_recovery_ratio": 50, "overworked": 0},
        ),
        (
            {"sleep_hours_per_night": nan},
            {
                "work_recovery_ratio": None,
                "sleep_deprived": 0,
                "resilience_index": None,
            },
        ),
        ({"meetings_per_day": inf}, {"high_meetings": 0, "meetings_burden": None}),
        (
            {"years_experience": -1},
            {"salary_per_experience": None, "tenure_experience_ratio": None},
        ),
        (
            {"team_size": -1, "salary_usd": -2},
            {"log_team_size": None, "log_salary": None},
        ),
        (
            {"salary_usd": 40_000, "years_experience": 3},
            {"log_salary": log(40_001), "salary_per_experience": 10_000},
        ),
        (
            {"seniority_level": "lead", "company_size": "Small (51-200)"},
            {"seniority_ord": 3, "company_size_ord": 2},
        ),
        (
            {"stress_score": 1e308, "manager_support_score": 10},
            {"stress_x_hours": None, "stress_x_no_support": 1e308},
        ),
    ],
)
def test_derived_features_handle_edge_cases(spark, tmp_path, answers, expected):
    data_dir = made_up.write_tables(
        tmp_path, survey_responses=[made_up.make_response(1, **answers)]
    )
    assert collect_rows(derive_features(spark, data_dir).select(*expected)) == [
        pytest.approx(expected)
    ]


def test_feature_selection_excludes_target_and_leakage_columns(spark, empty_dir):
    source = read_responses(spark, empty_dir)
    assert select_model_inputs(source) == ALL_INPUTS
    selected = select_model_inputs(
        source,
        ["stress_score", "burnout_score", "age", "company_size", "employee_id", "age"],
    )
    assert selected.order == (
        "stress_score",
        "age",
        *DERIVED_FEATURES,
        *MODEL_CATEGORICALS,
    )
    assert not [
        name
        for name in select_model_inputs(source, target="stress_score").order
        if "stress" in name
    ]
    assert (
        "work_mode"
        not in select_model_inputs(source, ["work_mode"], target="work_mode").order
    )


@pytest.mark.parametrize("huge", [1e141, 1e160, 1.5e308])
def test_moments_and_correlations_do_not_overflow(spark, huge):
    pdf = pd.DataFrame(
        {
            "a": [huge, huge / 20, huge, -huge / 2, 1.0, 3.0],
            "b": [5.0, 1.0, 2.0, 0.0, 4.0, 4.0],
        }
    )
    df = spark.createDataFrame(pdf)
    scaled = pdf.a / huge
    row = Distribution.of_columns(df, ["a"]).describe(QUARTILES).first()
    expected = (scaled.mean() * huge, scaled.std() * huge, scaled.skew(), scaled.kurt())
    assert (row.mean, row.std, row.skew, row.kurtosis) == pytest.approx(expected)
    correlations = {
        row[:2]: row.r
        for row in compute_correlations(df, [("a", "b"), ("a", "a")]).collect()
    }
    assert correlations == pytest.approx(
        {("a", "b"): scaled.corr(pdf.b), ("a", "a"): 1}
    )


def test_summary_statistics_match_pandas_with_large_offset(session):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"spread": rng.lognormal(size=501), "far": 1e9 + rng.integers(0, 7, 501)}
    )
    pdf.loc[::9, "spread"] = None
    distribution = Distribution.of_columns(
        session.createDataFrame(pdf).replace(nan, None), list(pdf)
    )
    for row in distribution.describe(QUARTILES).collect():
        column = pdf[row.column_name]
        assert (row.n, row.missing) == (column.count(), column.isna().sum())
        assert [row.q1, row.median, row.q3] == pytest.approx(
            list(column.quantile([0.25, 0.5, 0.75])), rel=1e-14
        )
        assert (row.mean, row.std) == pytest.approx((column.mean(), column.std()))
        assert (row.skew, row.kurtosis) == pytest.approx((column.skew(), column.kurt()))


def test_pairwise_complete_correlations_match_pandas(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.normal(size=(300, 3)).cumsum(axis=1), columns=list("abc")
    ).assign(flat=7.1)
    pdf = pdf.assign(c=pdf.c + 1e8).mask(rng.random(pdf.shape) < 0.2)
    correlations = compute_correlations(
        spark.createDataFrame(pdf).replace(nan, None), full_matrix_pairs(list(pdf))
    ).collect()
    for a, b, n, r in correlations:
        assert n == (pdf[a].notna() & pdf[b].notna()).sum()
        assert r == (None if "flat" in (a, b) else pytest.approx(pdf[a].corr(pdf[b])))


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    fences = Fences.fit(
        create_small_df(spark, [(6.1,), (6.5,), (6.8,), (7.1,), (9.0,)], "x double"),
        ["x"],
    )
    df = create_small_df(
        spark, [(5.6,), (8.0,), (5.599,), (8.001,), (None,)], "x double"
    )
    assert [row[0] for row in df.selectExpr(fences.flag_count()).collect()] == [
        0,
        0,
        1,
        1,
        0,
    ]


def test_deduplication_handles_nulls_empty_strings_and_signed_zeros(spark):
    rows = [
        *(
            (1, "a", None, 0.0),
            (2, None, "a", 0.0),
            (3, "a", "", 0.0),
            (4, "", "a", 0.0),
        ),
        *(
            (5, "a", None, -0.0),
            (6, "a", None, None),
            (7, None, None, None),
            (0, None, None, None),
        ),
    ]
    df = create_small_df(spark, rows, "id bigint, x string, y string, z double")
    assert dict(deduplicate_with_counts(df, "id", keep=[]).collect()) == {
        0: 2,
        1: 2,
        2: 1,
        3: 1,
        4: 1,
        6: 1,
    }


def test_positions_and_top_rows_match_full_sort(session):
    df = session.range(200).selectExpr(
        "id", "if(id % 3 > 0, 0, NULL) AS team", "id * 7 % 11 AS score"
    )
    ranked = sorted(df.collect(), key=lambda row: (-row.score, row.id))
    teams = [[row.id for row in ranked if row.team == team] for team in (0, None)]
    expected = {key: position for team in teams for position, key in enumerate(team, 1)}
    order = [F.desc("score"), "id"]
    assert (
        dict(with_position(df, ["team"], order).select("id", "position").collect())
        == expected
    )
    top_positions = dict(
        top_rows(df, ["team"], order, 4).select("id", "position").collect()
    )
    assert top_positions == {
        key: position for key, position in expected.items() if position <= 4
    }


def test_lookup_join_distributes_skewed_key_across_partitions(spark_at_scale):
    df = spark_at_scale.range(300).selectExpr(
        "id", "if(id < 200, 0, nullif(id, 299)) AS key"
    )
    lookup = SizedTable.staged(
        spark_at_scale.range(250).selectExpr("id AS key", "id + 1 AS found")
    )
    joined = (
        lookup_join(df, lookup, ["key"], spread_by="id")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected = [1] * 200 + list(range(201, 251)) + [None] * 50
    assert [row.found for row in sorted(joined, key=lambda row: row.id)] == expected
    assert len({row.task for row in joined if row.key == 0}) == 3


def test_range_predicate_covers_all_keys_and_skips_large_gaps(spark):
    keys_df = create_small_df(
        spark, [(key,) for key in (-3, 5, 7, 90_000, 90_002, None)], "id long"
    )
    matched_ids = [
        row.id
        for row in spark.range(-10, 100_000)
        .where(build_range_predicate(keys_df, "id"))
        .collect()
    ]
    assert matched_ids == [*range(-3, 8), *range(90_000, 90_003)]
    assert build_range_predicate(keys_df.limit(0), "id") == "false"


def test_classification_metrics_match_hand_calculated_values(spark):
    counts = [("a", "a", 6), ("a", "b", 2), ("b", "b", 1), ("b", "c", 1)]
    confusion_df = create_small_df(
        spark, counts, "actual string, predicted string, n bigint"
    )
    assert metrics.compute_overall_metrics(confusion_df).first() == pytest.approx(
        (10, 0.7, (6 / 7 + 0.4) / 3, 0.8 * 6 / 7 + 0.2 * 0.4)
    )
    report = {
        row.label: row[1:6]
        for row in metrics.build_classification_report(confusion_df).collect()
    }
    assert report["a"] == pytest.approx((1, 0.75, 6 / 7, 8, "great"))
    assert report["c"] == (0, 0, 0, 0, "weak")
    assert report["macro avg"] == pytest.approx(
        (4 / 9, 1.25 / 3, (6 / 7 + 0.4) / 3, 10, None)
    )


def test_sql_literals_round_trip(spark):
    values = [
        *made_up.EDGE_CASE_STRINGS,
        "'; DROP TABLE x; --",
        "\0",
        -(2**63),
        5e-324,
        -inf,
        True,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="more than 2 ids"):
        collect_bounded(spark.range(3), 2, "ids")


def test_staging_uses_checkpoint_dir_and_requires_it_on_a_cluster(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stage(spark.range(3)).inputFiles()
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_job_keeps_only_staged_tables_referenced_by_its_result(spark):
    staging_dirs = {}

    def stage_and_track(name, df):
        staged_df = stage(df)
        staging_dirs[name] = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        return staged_df

    @releasing_stages
    def run_step(name):
        return stage_and_track(name, stage_and_track(f"before {name}", spark.range(3)))

    @releasing_stages
    def run_job(fails):
        _, used_df = run_concurrently(
            spark, [lambda: run_step("unused"), lambda: run_step("used")]
        )
        if fails:
            raise RuntimeError
        return used_df.where("id > 0")

    assert run_job(fails=False).count() == 2
    assert [name for name, path in staging_dirs.items() if path.exists()] == ["used"]
    with pytest.raises(RuntimeError):
        run_job(fails=True)
    assert not any(path.exists() for path in staging_dirs.values())
