"""Tests that compare jobs with hand-calculated results on small tables. All responses and reports are synthetic."""

import shutil
from datetime import UTC, datetime
from math import log

import pytest

from emberlens.operators.distribution import Distribution
from emberlens.operators.voting import MEMBERS
from emberlens.plans import evaluation, home, profiling, reports
from emberlens.schema import PROBABILITY_COLUMNS, WEIGHT_COLUMNS
from emberlens.sources.tables import read_published
from emberlens.workspace import create_small_df
from tests import made_up

ANSWERS = (
    "burnout_level",
    "stress_score",
    "work_hours_per_week",
    "sleep_hours_per_night",
    "age",
    "job_role",
)
RESPONSES = [
    ("Low", 1.0, 40, 8.0, 20, "b"),
    ("Low", 3.0, 42, 7.0, 25, ""),
    ("Severe", 8.0, 44, 4.0, None, 'Say "é"\n'),
    ("Severe", 9.0, 46, 4.0, None, "b"),
    ("Severe", 11.0, 48, 4.0, None, None),
]
REQUESTS = [
    {"stress_score": 7.5, "work_hours_per_week": 60, "sleep_hours_per_night": 4.25},
    {"stress_score": 4.0},
    {},
]
REPORTS = [
    '{"accuracy": 0.5}',
    '{"accuracy": 0.1, "accuracy": 0.6, "best_params": {"a": {"gone": 1}, "b": 3, "c": {},'
    ' "a": {"depth": 2, "depth": 4, "Depth": 0.5, "text": "7", "flag": true, "none": null, "vast": -1e999}}}',
]


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    """Write the example tables and return their directory.

    Ensemble member a predicts odds of 1:5:1:1 for High, Low, Moderate and Severe, or 1:5:1:13 when stress exceeds 5.
    Member b predicts equal odds. Work hours have Q1 = 42 and Q3 = 46, so the IQR fences are 36 and 52.
    """
    defaults = dict.fromkeys(("fill", *WEIGHT_COLUMNS), 0.0)
    terms = [
        {"member": "a", "feature": "intercept", "fill": 1.0, "w_low": log(5)},
        {
            "member": "a",
            "feature": "stress_score",
            "threshold": 5.0,
            "w_severe": log(13),
        },
        {"member": "b", "feature": "intercept"},
    ]
    submitted_at = datetime(2025, 9, 1, tzinfo=UTC)
    requests = [
        request | {"request_id": i, "submitted_at": submitted_at}
        for i, request in enumerate(REQUESTS)
    ]
    scores = dict(
        zip(
            MEMBERS,
            [(0.1, 0.6, 0.0, 0.3), (0.1, 0.5, 0.0, 0.4), (0.2, 0.2, 0.0, 0.6)],
            strict=True,
        )
    )
    return made_up.write_tables(
        tmp_path_factory.mktemp("tiny"),
        survey_responses=[
            dict(zip(ANSWERS, row, strict=True), employee_id=i)
            for i, row in enumerate(RESPONSES)
        ],
        risk_requests=[*requests, requests[0]],
        model_terms=[defaults | term | {"term_id": i} for i, term in enumerate(terms)],
        member_scores=[
            dict(zip(PROBABILITY_COLUMNS, p, strict=True), case_id=1, member=m)
            for m, p in scores.items()
        ],
        run_reports=[{"report_id": i, "body": body} for i, body in enumerate(REPORTS)],
    )


def make_distribution(spark, values):
    return Distribution.of_columns(
        create_small_df(spark, [(value,) for value in values], "x double"), ["x"]
    )


def test_only_last_histogram_bin_includes_its_upper_edge(spark):
    bins_df = make_distribution(spark, [0.0, 1.9, 2.0, 2.0, 7.9, 8.0, None]).histogram(
        4
    )
    assert sorted(bins_df.select("bin", "n").collect()) == [
        (0, 2),
        (1, 2),
        (2, 0),
        (3, 2),
    ]
    single_bin_df = make_distribution(spark, [3.0, 3.0]).histogram(4).filter("n > 0")
    assert single_bin_df.select("bin", "n", "range_min", "range_max").collect() == [
        (2, 2, 2.5, 3.5)
    ]


def test_whiskers_end_at_most_extreme_values_within_iqr_fences(spark):
    box_df = make_distribution(
        spark, [-20.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 12.0, 12.5]
    ).box_stats()
    stats_df = box_df.select(
        "q1", "median", "q3", "low", "high", "whisker_low", "whisker_high", "outliers"
    )
    assert stats_df.collect() == [(2, 4, 6, -4, 12, 1, 12, 2)]


def test_density_uses_separate_bin_range_per_level(spark, tiny_dir):
    nonempty_bins = (
        profiling.density_by_level(spark, tiny_dir)
        .filter("feature = 'work_recovery_ratio' AND n > 0")
        .collect()
    )
    # The ratios are 5 and 6 for Low, and 11, 11.5 and 12 for Severe, so every bin is 0.02 wide.
    expected = {
        ("Low", 0): 25,
        ("Low", 49): 25,
        **{("Severe", bin_index): 50 / 3 for bin_index in (0, 25, 49)},
    }
    assert {
        (row.level, row.bin): row.density for row in nonempty_bins
    } == pytest.approx(expected)


def test_tied_vote_predicts_first_level_unless_weights_break_the_tie(spark, tiny_dir):
    unweighted, weighted = (
        job(spark, tiny_dir).first()
        for job in (evaluation.soft_vote, evaluation.weighted_vote)
    )
    assert (
        unweighted.p_low,
        unweighted.p_severe,
        unweighted.predicted,
    ) == pytest.approx((1.3 / 3, 1.3 / 3, "Low"))
    assert (weighted.p_low, weighted.p_severe, weighted.predicted) == pytest.approx(
        (0.41, 0.45, "Severe")
    )


def test_duplicate_json_keys_keep_last_value(spark, tiny_dir, tmp_path):
    settings = {
        "depth": 4,
        "Depth": 0.5,
        "text": None,
        "flag": None,
        "none": None,
        "vast": None,
    }
    expected = {(1, "a", *setting) for setting in settings.items()}
    scorecard_df = reports.model_page_scorecard(spark, tiny_dir, str(tmp_path))
    assert dict(scorecard_df.select("report_id", "accuracy_pct").collect()) == {
        0: 50,
        1: 60,
    }
    assert (
        set(read_published(spark, str(tmp_path), "best_settings").collect()) == expected
    )
    assert set(reports.report_best_settings(spark, tiny_dir).collect()) == expected


def test_home_page_counts_levels_and_uses_latest_report(spark, tiny_dir, tmp_path):
    assert (
        home.home_page_summary(spark, tiny_dir, str(tmp_path))
        .first()
        .model_accuracy_pct
        == 60
    )
    counts = (
        read_published(spark, str(tmp_path), "level_counts")
        .orderBy("position")
        .collect()
    )
    assert counts == [
        ("Low", 1, 2, 40),
        ("Moderate", 2, None, None),
        ("High", 3, None, None),
        ("Severe", 4, 3, 60),
    ]
