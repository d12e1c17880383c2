"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from emberlens.operators.views import ExplorePage
from emberlens.plans import (
    cleaning,
    evaluation,
    explore,
    features,
    profiling,
    reports,
    splits,
)
from emberlens.sources.tables import read_responses, read_table
from tests import made_up


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def get_shuffle_widths(plan):
    """Return the number of input columns for each shuffle."""
    return [int(width) for width in re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)]


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    "job",
    [
        features.derive_features,
        features.target_encode_out_of_fold,
        splits.stratified_holdout,
        splits.stratified_folds,
        splits.level_index_and_weights,
    ],
)
def test_row_wise_results_need_no_shuffle(spark, sample_dir, plan_of, job):
    assert get_shuffle_widths(plan_of(job(spark, sample_dir))) == []


@pytest.mark.parametrize(
    ("job", "widths"),
    [(evaluation.soft_vote, [13])],
)
def test_only_required_columns_are_shuffled(spark, sample_dir, plan_of, job, widths):
    assert get_shuffle_widths(plan_of(job(spark, sample_dir))) == widths


def test_partial_aggregation_runs_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(cleaning.dedup_responses(spark, sample_dir))
    assert (
        "partial_min(employee_id" in plan
        and "Sort" not in plan
        and "Window" not in plan
    )
    assert (
        max(get_shuffle_widths(plan_of(profiling.level_balance(spark, sample_dir))))
        <= 5
    )


def test_explore_page_count_blocks_share_one_scan(spark, sample_dir):
    views_df = read_table(spark, sample_dir, "explore_views")
    page = ExplorePage.of(
        read_responses(spark, sample_dir), views_df
    ).with_shared_counts()
    for block in (
        page.level_distribution,
        page.group_breakdown,
        page.histogram,
        page.box_stats,
    ):
        assert not any("survey_responses" in file for file in block().inputFiles())


def test_views_use_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of, tmp_path
):
    views = [
        {"view_id": 1, "countries": ["Mu"], "age_range": {"low": 30, "high": 40}},
        {"view_id": 2, "countries": ["Lemuria"], "age_range": {"low": 25}},
    ]
    views_df = read_table(
        spark, made_up.write_tables(tmp_path, explore_views=views), "explore_views"
    )
    plan = plan_of(
        ExplorePage.of(read_responses(spark, sample_dir), views_df).group_breakdown()
    )
    [scan_node] = [node for node in plan.split("\n\n") if "survey_responses" in node]
    [pushed_filters] = re.findall(r"PushedFilters: (.*)", scan_node)
    assert (
        "GreaterThanOrEqual(age,25)" in pushed_filters
        and "In(country, [Lemuria,Mu])" in pushed_filters
    )
    assert get_scanned_columns(scan_node) == {
        "age",
        "country",
        "job_role",
        "burnout_level",
    }


def test_joining_votes_to_cases_needs_no_extra_shuffle(
    spark_at_scale, sample_dir, plan_of
):
    plan = plan_of(evaluation.confusion_matrix(spark_at_scale, sample_dir))
    assert plan.count("hashpartitioning(case_id") == 2
    assert "EqualTo(fold,0)" in plan


def test_each_report_is_parsed_once(spark, sample_dir, plan_of):
    assert (
        plan_of(reports.report_confusion_percent(spark, sample_dir)).count("parseJson")
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [explore.explore_correlation, explore.explore_preview, evaluation.cv_leaderboard],
)
def test_plan_has_no_cross_joins_or_python_udfs(
    spark_at_scale, sample_dir, plan_of, job
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas",
        plan_of(job(spark_at_scale, sample_dir)),
    )
