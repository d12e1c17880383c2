"""Jobs that compute the dashboard's explore page for every saved view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlens.operators.ordering import with_position
from emberlens.operators.reshape import value_counts
from emberlens.operators.views import LIST_FILTERS, RANGE_FILTERS, ExplorePage
from emberlens.sources.tables import publish_all, read_responses, read_table
from emberlens.workspace import (
    run_concurrently,
    resolve_output_folder,
    releasing_stages,
)


def _load_explore_page(
    spark: SparkSession, data_dir: str, of_views: str = "true"
) -> ExplorePage:
    views = read_table(spark, data_dir, "explore_views").filter(of_views)
    return ExplorePage.of(read_responses(spark, data_dir), views)


@releasing_stages
def explore_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the filter controls: the sorted selectable values and the slider bounds."""
    responses = read_responses(spark, data_dir)
    values = value_counts(responses, list(LIST_FILTERS.values()), "string").dropna()
    options = with_position(
        values.selectExpr("column_name", "value AS option"), ["column_name"], ["option"]
    )
    bound_structs = ", ".join(
        f"struct('{name}', 1L, min({name})), struct('{name}', 2L, max({name}))"
        for name in RANGE_FILTERS.values()
    )
    bounds = responses.selectExpr(
        f"inline(array({bound_structs})) AS (column_name, position, bound)"
    )
    controls = options.unionByName(bounds, allowMissingColumns=True)
    return controls.select("column_name", "position", "option", "bound")


@releasing_stages
def explore_page_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every block of the explore page for every saved view, and return the level distribution."""
    page = _load_explore_page(spark, data_dir)
    folder = resolve_output_folder(spark, "explore_page_refresh", output_dir)

    def publish_count_blocks() -> DataFrame:
        page_with_counts = page.with_shared_counts()
        blocks = {
            "level_distribution": page_with_counts.level_distribution,
            "group_breakdown": page_with_counts.group_breakdown,
            "histogram": page_with_counts.histogram,
            "box_stats": page_with_counts.box_stats,
        }
        return publish_all(spark, folder, blocks)["level_distribution"]

    other_blocks = {"correlation": page.correlation, "preview": page.preview}
    level_distribution, _ = run_concurrently(
        spark, [publish_count_blocks, lambda: publish_all(spark, folder, other_blocks)]
    )
    return level_distribution


@releasing_stages
def explore_group_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each view's responses by its selected grouping column and burnout label."""
    return _load_explore_page(spark, data_dir).group_breakdown()


@releasing_stages
def explore_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram of each view's selected column, split by burnout label."""
    return _load_explore_page(spark, data_dir).histogram()


@releasing_stages
def explore_histogram_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each view's histogram across all labels, including unlabelled responses."""
    return _load_explore_page(spark, data_dir).histogram(by_label=False)


@releasing_stages
def explore_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of each view's selected column per burnout label."""
    return _load_explore_page(spark, data_dir).box_stats()


@releasing_stages
def explore_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each view's correlation matrix of the twelve heat map columns, with display labels."""
    return _load_explore_page(spark, data_dir).correlation()


@releasing_stages
def explore_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 200 responses that match each view."""
    return _load_explore_page(spark, data_dir).preview()


@releasing_stages
def explore_export_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the matches of each view with ``download`` set to ``export/view_id=N``, and read them back."""
    folder = resolve_output_folder(spark, "explore_export_csv", output_dir)
    return _load_explore_page(spark, data_dir, of_views="download").export(
        f"{folder}/export"
    )
