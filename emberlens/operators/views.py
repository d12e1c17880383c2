"""Compute the blocks of the explore page for all saved views at once.

Responses are matched to views through a bitmap index: views are numbered, and each filter value maps to a bitmap of
the views that accept it. Intersecting the bitmaps of a response's values gives the views that it matches, so the cost
per response is one machine word per 64 views, plus its matches.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from emberlens.functions.display import short_label
from emberlens.functions.sql import to_aliased_columns, literal_list, literal
from emberlens.operators.correlation import compute_correlations, full_matrix_pairs
from emberlens.operators.crosstab import level_counts, with_share
from emberlens.operators.distribution import HISTOGRAM_BINS, Distribution
from emberlens.operators.joins import lookup_join
from emberlens.operators.ordering import top_rows, with_running_total
from emberlens.schema import (
    INPUT_CATEGORICALS,
    LEVEL_COLUMN,
    NUMERIC_ANSWERS,
    RESPONSE_ID,
)
from emberlens.sources.csv_files import export_csv
from emberlens.sources.tables import ensure_parallelism
from emberlens.workspace import SizedTable, run_concurrently, stage

PREVIEW_ROWS = 200

# Columns shown in the page's correlation heat map.
HEAT_MAP_COLUMNS = (
    "age",
    "work_hours_per_week",
    "sleep_hours_per_night",
    "exercise_days_per_week",
    "vacation_days_taken",
    "meetings_per_day",
    "manager_support_score",
    "work_life_balance_score",
    "job_satisfaction_score",
    "deadline_pressure_score",
    "autonomy_score",
    "stress_score",
)

# View filter settings, mapped to the response columns they apply to.
LIST_FILTERS = {
    "countries": "country",
    "job_roles": "job_role",
    "work_modes": "work_mode",
}
RANGE_FILTERS = {"age_range": "age", "hours_range": "work_hours_per_week"}

# Settings that select a chart's column, mapped to (default column, allowed columns).
CHARTS = {
    "group_column": ("job_role", INPUT_CATEGORICALS),
    "histogram_column": ("stress_score", NUMERIC_ANSWERS),
    "box_column": ("work_hours_per_week", NUMERIC_ANSWERS),
}

# Ranges are indexed per integer. Values below 0 or above this limit are clamped, then rechecked after the lookup.
_MAX_INDEXED_VALUE = 127
_MAX_PUSHDOWN_VALUES = 100
_SET_BITS_BY_BYTE = ", ".join(
    f"array({literal_list(bit for bit in range(8) if byte >> bit & 1)})"
    for byte in range(256)
)


@dataclass(frozen=True)
class ExplorePage:
    """Computes each block for all views in one scan, reading only its columns and applying the same filters.

    ``index`` holds the bitmaps keyed by ``setting`` and ``value``; a null value marks the views that do not filter on
    that setting. ``outline`` holds view statistics used as plan constants, and ``counts`` the shared chart aggregates.
    """

    responses: DataFrame
    views: SizedTable
    index: SizedTable
    outline: Row
    unrestricted: Mapping[str, Sequence[int]]
    counts: DataFrame | None = None

    @classmethod
    def of(cls, responses: DataFrame, saved_views: DataFrame) -> ExplorePage:
        """Build the page by indexing ``saved_views``. A null setting means no filter, or the default chart column."""
        columns = {}
        for setting, (default, allowed) in CHARTS.items():
            selected = f"coalesce({setting}, {literal(default)})"
            columns[setting] = F.expr(
                f"if({selected} IN ({literal_list(allowed)}), {selected}, NULL)"
            )
        resolved = saved_views.withColumns(columns)
        staged, view_stats = run_concurrently(
            saved_views.sparkSession,
            [lambda: SizedTable.staged(resolved), _summarize_views(resolved).first],
        )
        numbered = with_running_total(
            staged, [], ["view_id"], weight="1"
        ).withColumnRenamed("before", "_view")
        views = staged.summary(numbered.drop("total"))
        index = SizedTable.staged(
            _build_bitmap_index(views.frame, words=math.ceil(view_stats.views / 64))
        )
        unrestricted = dict(
            index.frame.filter("value IS NULL").select("setting", "bits").collect()
        )
        return cls(
            responses.filter(_build_pushdown_predicate(view_stats, index.frame)),
            views,
            index,
            view_stats,
            unrestricted,
        )

    def matches(self, *settings: str) -> DataFrame:
        """Return one row per response and matching ``view_id``, including the given view ``settings``."""
        df, bitmaps = self.responses, []
        join_keys = {
            **LIST_FILTERS,
            **{
                name: f"string({_clamp_to_index_range(column)})"
                for name, column in RANGE_FILTERS.items()
            },
        }
        for setting, join_key in join_keys.items():
            unrestricted_bitmap = f"cast(array({literal_list(self.unrestricted.get(setting, ()))}) AS array<bigint>)"
            bitmaps.append(f"coalesce(get({unrestricted_bitmap}, _word), 0)")
            if self.outline[f"restricting_{setting}"]:
                entries = self.index.frame.filter(f"setting = '{setting}'")
                lookup = entries.selectExpr("value AS _key", f"bits AS _{setting}")
                keyed = df.withColumn("_key", F.expr(join_key))
                df = lookup_join(
                    keyed,
                    replace(self.index, frame=lookup),
                    ["_key"],
                    spread_by=RESPONSE_ID,
                )
                bitmaps[-1] = f"({bitmaps[-1]} | coalesce(get(_{setting}, _word), 0))"

        bit_offsets = range(0, min(max(self.outline.views, 1), 64), 8)
        candidates = (
            df.selectExpr(
                "*",
                f"explode(sequence(0, {max(self.outline.views - 1, 0) // 64})) AS _word",
            )
            .selectExpr("*", f"explode(array({' & '.join(bitmaps)})) AS _bits")
            .selectExpr(
                "*",
                f"explode(if(_bits = 0, NULL, array({literal_list(bit_offsets)}))) AS _place",
            )
            .selectExpr(
                "*",
                f"explode(array({_SET_BITS_BY_BYTE})[int(shiftright(_bits, _place) & 255)]) AS _bit",
            )
            .selectExpr(*self.responses.columns, "64L * _word + _place + _bit AS _view")
        )
        active_ranges = [
            setting
            for setting in RANGE_FILTERS
            if self.outline[f"restricting_{setting}"]
        ]
        view_settings = self.views.frame.select(
            "_view", F.struct("view_id", *active_ranges, *settings).alias("_facts")
        )
        matched = lookup_join(
            candidates,
            replace(self.views, frame=view_settings),
            ["_view"],
            spread_by=RESPONSE_ID,
        )
        for setting in active_ranges:
            column = RANGE_FILTERS[setting]
            is_out_of_range = (
                f"{column} < _facts.{setting}.low OR {column} > _facts.{setting}.high"
            )
            matched = matched.filter(f"({is_out_of_range}) IS NOT TRUE")
        return matched.select(
            "_facts.view_id",
            *self.responses.columns,
            *(f"_facts.{name}" for name in settings),
        )

    def with_shared_counts(self) -> ExplorePage:
        """Return a copy with the counts for the level distribution and all charts precomputed in one scan."""
        return replace(self, counts=stage(self._count(list(CHARTS))))

    def level_distribution(self) -> DataFrame:
        counts = level_counts(
            self._counts("group_column"), self._view_ids(), weight="n"
        )
        return counts.selectExpr(
            "view_id", "level", "position", "n", "total AS matched"
        )

    def group_breakdown(self) -> DataFrame:
        counts = self._counts("group_column").selectExpr(
            "view_id", "text AS group_value", LEVEL_COLUMN, "n"
        )
        return with_share(counts.dropna(), ["view_id", "group_value"])

    def histogram(self, by_label: bool = True) -> DataFrame:
        distribution = self._distribution("histogram_column", by_label)
        return distribution.histogram(
            HISTOGRAM_BINS, range_by=["view_id"], keep_empty_bins=False
        )

    def box_stats(self) -> DataFrame:
        return (
            self._distribution("box_column", by_label=True)
            .box_stats()
            .drop("missing", "low", "high")
        )

    def correlation(self) -> DataFrame:
        matches = replace(self, responses=ensure_parallelism(self.responses)).matches()
        return compute_correlations(
            matches, full_matrix_pairs(HEAT_MAP_COLUMNS), self._view_ids()
        ).selectExpr(
            "view_id",
            f"{short_label('column_a')} AS label_a",
            f"{short_label('column_b')} AS label_b",
            "bround(r, 2) AS r",
        )

    def preview(self, limit: int = PREVIEW_ROWS) -> DataFrame:
        """Return the first ``limit`` matching responses for each view.

        A scan of the filter columns finds their ids. Full rows are then fetched with the maximum id as a
        pushed-down upper bound, which skips most of a table that was written roughly in id order.
        """
        ids = self.matches().select("view_id", RESPONSE_ID)
        first_ids = SizedTable.staged(top_rows(ids, ["view_id"], [RESPONSE_ID], limit))
        [max_id] = first_ids.frame.agg(F.max(RESPONSE_ID)).first()
        pruned = self.responses.filter(F.col(RESPONSE_ID) <= F.lit(max_id))
        preview_ids = (
            F.broadcast(first_ids.frame) if first_ids.is_small else first_ids.frame
        )
        return pruned.join(preview_ids, RESPONSE_ID).select(
            "view_id", "position", *self.responses.columns
        )

    def export(self, path: str) -> DataFrame:
        """Write a CSV folder for each view and return the exported rows."""
        return export_csv(self.matches(), path, self._view_ids())

    def _count(self, charts: Sequence[str]) -> DataFrame:
        """Count matches as ``n`` by view, label, ``chart`` and the ``text`` or ``value`` of the chart's column."""
        chart_structs = []
        for setting in charts:
            field_exprs = {"text": "string(NULL)", "value": "double(NULL)"}
            if branches := " ".join(
                f"WHEN '{name}' THEN {name}" for name in self.outline[setting]
            ):
                name, dtype = (
                    ("text", "string")
                    if CHARTS[setting][1] is INPUT_CATEGORICALS
                    else ("value", "double")
                )
                field_exprs[name] = f"{dtype}(CASE {setting} {branches} END)"
            fields = ", ".join(f"{sql} AS {name}" for name, sql in field_exprs.items())
            chart_structs.append(
                f"struct({list(CHARTS).index(setting)} AS chart, {fields})"
            )
        exploded = self.matches(*charts).selectExpr(
            "view_id", LEVEL_COLUMN, f"inline(array({', '.join(chart_structs)}))"
        )
        return exploded.groupBy(exploded.columns).agg(F.expr("count(*) AS n"))

    def _counts(self, chart: str) -> DataFrame:
        counts = self._count([chart]) if self.counts is None else self.counts
        return counts.filter(f"chart = {list(CHARTS).index(chart)}")

    def _distribution(self, chart: str, by_label: bool) -> Distribution:
        by = ["view_id", LEVEL_COLUMN] if by_label else ["view_id"]
        counts = self._counts(chart).dropna(subset=[*by, "value"])
        return Distribution(
            (
                counts
                if by_label
                else counts.groupBy(*by, "value").agg(F.expr("sum(n) AS n"))
            ),
            by,
        )

    def _view_ids(self) -> DataFrame:
        return self.views.frame.select("view_id")


def _clamp_to_index_range(expr: str) -> str:
    return f"CASE WHEN {expr} < 0 THEN 0 WHEN {expr} > {_MAX_INDEXED_VALUE} THEN {_MAX_INDEXED_VALUE} ELSE {expr} END"


def _accepted_values(setting: str) -> str:
    """Build SQL for the values that a view's filter accepts: a string array, or null if the filter is unset."""
    if setting in LIST_FILTERS:
        return f"array_compact({setting})"
    low = _clamp_to_index_range(f"coalesce({setting}.low, 0)")
    high = _clamp_to_index_range(f"coalesce({setting}.high, {_MAX_INDEXED_VALUE})")
    range_values = (
        f"cast(if({low} <= {high}, sequence({low}, {high}), array()) AS array<string>)"
    )
    return f"if(coalesce({setting}.low, {setting}.high) IS NULL, NULL, {range_values})"


def _summarize_views(views: DataFrame) -> DataFrame:
    """Return one fixed-size row with the view count, filter usage counts, overall range bounds and chart columns."""
    agg_exprs = {
        "views": "count(*)",
        **{setting: f"sort_array(collect_set({setting}))" for setting in CHARTS},
    }
    for setting in (*LIST_FILTERS, *RANGE_FILTERS):
        agg_exprs[f"restricting_{setting}"] = f"count({_accepted_values(setting)})"
    for setting in RANGE_FILTERS:
        for side, agg_fn in (("low", "min"), ("high", "max")):
            agg_exprs[f"{setting}_{side}"] = (
                f"if(count({setting}.{side}) = count(*), {agg_fn}({setting}.{side}), NULL)"
            )
    return views.agg(*to_aliased_columns(agg_exprs))


def _build_bitmap_index(views: DataFrame, words: int) -> DataFrame:
    settings = (*LIST_FILTERS, *RANGE_FILTERS)
    filters = (
        f"struct('{setting}' AS setting, {_accepted_values(setting)} AS accepted)"
        for setting in settings
    )
    return (
        views.selectExpr("_view", f"inline(array({', '.join(filters)}))")
        .selectExpr(
            "_view",
            "setting",
            "explode(coalesce(accepted, array(string(NULL)))) AS value",
        )
        .repartition("setting", "value")
        .groupBy("setting", "value", F.expr("int(_view div 64) AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(_view % 64))) AS bits"))
        .groupBy("setting", "value")
        .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS used"))
        .selectExpr(
            "setting",
            "value",
            f"transform(sequence(0, {words}), word -> coalesce(used[word], 0)) AS bits",
        )
    )


def _build_pushdown_predicate(view_stats: Row, index: DataFrame) -> str:
    """Build a predicate that holds for the matches of every view and can be pushed down to Parquet scans."""
    predicates = []
    for setting, column in RANGE_FILTERS.items():
        for side, comparison in (("low", ">="), ("high", "<=")):
            if (bound := view_stats[f"{setting}_{side}"]) is not None:
                predicates.append(f"{column} {comparison} {bound}")
    for setting, column in LIST_FILTERS.items():
        if view_stats[f"restricting_{setting}"] == view_stats.views:
            values = sorted(
                row.value
                for row in index.filter(f"setting = '{setting}'").take(
                    _MAX_PUSHDOWN_VALUES + 1
                )
            )
            if len(values) <= _MAX_PUSHDOWN_VALUES:
                predicates.append(
                    f"{column} IN ({literal_list(values)})" if values else "false"
                )
    return " AND ".join(predicates or ["true"])
