"""Streaming jobs. Each processes the files added since its last run, writes to ``output_dir`` and returns its table.

No job uses a watermark, so late and redelivered rows are handled no matter how late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.functions.sql import to_aliased_columns, literal
from emberlens.learning.trained_model import load_scorer
from emberlens.operators.cleaning import compute_outlier_fences
from emberlens.operators.crosstab import with_share
from emberlens.operators.duplicates import (
    deduplicate_with_counts,
    keep_latest,
    merge_duplicate_counts,
)
from emberlens.operators.joins import build_range_predicate
from emberlens.operators.metrics import confusion_counts
from emberlens.operators.outliers import Fences
from emberlens.operators.profile import running_moments
from emberlens.operators.reshape import fill_missing_column_rows
from emberlens.operators.voting import MEMBERS, filter_labelled_cases, vote
from emberlens.schema import (
    FENCE_COLUMNS,
    LEVEL_COLUMN,
    NUMERIC_ANSWERS,
    PROBABILITY_COLUMNS,
    REQUEST_ID,
    RESPONSE_ID,
    RESPONSE_SCHEMA,
    to_ddl,
)
from emberlens.sources import files
from emberlens.sources.csv_lines import (
    get_accepted_rows,
    parse_csv_lines,
    get_rejected_lines,
)
from emberlens.sources.tables import (
    read_responses,
    read_table,
    ensure_parallelism,
    table_path,
)
from emberlens.sources.versions import current_version
from emberlens.streaming.arrivals import (
    deduplicate_stream,
    first_seen_in_batch,
    with_batch_time,
)
from emberlens.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    maintain_summary_table,
    maintain_running_totals,
    read_stream,
    run_stream,
    create_empty_batch,
)
from emberlens.streaming.tables import AppendTable, MergeTable
from emberlens.workspace import (
    cached,
    resolve_output_folder,
    releasing_stages,
    create_small_df,
    stage,
)

_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(submitted_at) / 86400)))"


def _get_latest_lines(accepted: DataFrame) -> DataFrame:
    return keep_latest(accepted, RESPONSE_ID, "line_id").select(
        *RESPONSE_SCHEMA, "line_id"
    )


def ingested_responses(spark: SparkSession, output_dir: str) -> MergeTable:
    """Return the table that ``stream_ingest_csv`` maintains. It can be read while the stream runs."""
    empty_df = create_small_df(
        spark, [], to_ddl({**RESPONSE_SCHEMA, "line_id": "bigint"})
    )
    return MergeTable(f"{output_dir}/ingested_responses", empty_df, _get_latest_lines)


def distinct_responses(spark: SparkSession, output_dir: str) -> MergeTable:
    """Return the table that ``stream_dedup_responses`` maintains. It can be read while the stream runs."""
    empty_df = create_small_df(
        spark, [], to_ddl({**RESPONSE_SCHEMA, "copies": "bigint"})
    )
    return MergeTable(
        f"{output_dir}/distinct_responses",
        empty_df,
        lambda df: merge_duplicate_counts(df, RESPONSE_ID),
    )


def stream_ingest_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Parse incoming CSV lines and upsert one typed row per respondent, keeping the most recently delivered line.

    Maintains ``ingested_responses``, which is returned, and the quarantine table ``rejected_lines``.
    """
    lines = read_stream(spark, data_dir, "survey_lines", pace)
    folder = resolve_output_folder(spark, "stream_ingest_csv", output_dir)
    responses_table = ingested_responses(spark, folder)
    quarantine_table = AppendTable(
        table_path(folder, "rejected_lines"),
        get_rejected_lines(parse_csv_lines(create_empty_batch(lines))),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_csv_lines(ensure_parallelism(batch_df))) as parsed_df:
            responses_table.add(
                _get_latest_lines(get_accepted_rows(parsed_df)), batch_id
            )
            quarantine_table.add(get_rejected_lines(parsed_df), batch_id)

    run_stream(
        spark,
        lines.writeStream.foreachBatch(write_batch),
        folder,
        "ingested_responses",
        pace,
    )
    return responses_table.read()


def stream_dedup_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate incoming responses, keeping the lowest id and the occurrence count of each distinct response.

    The ``distinct_responses`` table holds all answers and is the job's only state; a state store would hold a
    second copy of every response.
    """
    responses = read_stream(spark, data_dir, "survey_responses", pace)
    folder = resolve_output_folder(spark, "stream_dedup_responses", output_dir)
    table = distinct_responses(spark, folder)
    writer = responses.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.add(
            deduplicate_with_counts(batch_df, RESPONSE_ID), batch_id
        )
    )
    run_stream(spark, writer, folder, "distinct_responses", pace)
    return table.read().select(RESPONSE_ID, LEVEL_COLUMN, "copies")


def stream_level_shares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain burnout level shares by work mode, with mean hours, sleep and stress, in ``level_shares``."""
    group_cols = ["work_mode", LEVEL_COLUMN]
    mean_exprs = {
        "avg_hours": "avg(work_hours_per_week)",
        "avg_sleep": "avg(sleep_hours_per_night)",
        "avg_stress": "avg(stress_score)",
    }
    responses = read_stream(spark, data_dir, "survey_responses", pace).dropna(
        subset=group_cols
    )
    return maintain_summary_table(
        responses.groupBy(group_cols).agg(
            *to_aliased_columns({"n": "count(*)", **mean_exprs})
        ),
        lambda counts: with_share(counts, ["work_mode"]).select(
            *group_cols, "n", "share", *mean_exprs
        ),
        resolve_output_folder(spark, "stream_level_shares", output_dir),
        "level_shares",
        pace,
    )


def stream_numeric_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the moments, minimum and maximum of every numeric answer in ``numeric_profile``."""
    return maintain_summary_table(
        running_moments(
            read_stream(spark, data_dir, "survey_responses", pace), NUMERIC_ANSWERS
        ),
        lambda moments: fill_missing_column_rows(moments, NUMERIC_ANSWERS).fillna(
            {"n": 0, "missing": 0}
        ),
        resolve_output_folder(spark, "stream_numeric_profile", output_dir),
        "numeric_profile",
        pace,
    )


@releasing_stages
def _load_or_fit_fences(spark: SparkSession, data_dir: str, folder: str) -> Fences:
    """Fit and save outlier fences on the first run. Later runs load them unchanged without rescanning responses."""
    if "fences.parquet" in files.list_complete_folders(spark, folder):
        return Fences.load(spark, folder)
    fences = compute_outlier_fences(read_responses(spark, data_dir))
    fences.save(spark, folder)
    return fences


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming requests and append each to ``scores`` exactly once.

    Uses the stored ensemble in ``model_terms``, or the model and fences that a run has published to ``model_dir``.
    """
    version_path = model_dir and current_version(spark, model_dir)
    model = load_scorer(spark, data_dir, version_path)
    folder = resolve_output_folder(spark, "stream_score_requests", output_dir)
    fences = (
        Fences.load(spark, version_path)
        if version_path
        else _load_or_fit_fences(spark, data_dir, folder)
    )

    def score_requests(df: DataFrame) -> DataFrame:
        return model.score(df).selectExpr(
            *(
                REQUEST_ID,
                "submitted_at",
                *PROBABILITY_COLUMNS,
                "predicted",
                "risk_score",
            ),
            f"{fences.flag_count()} AS warning_count",
        )

    submissions = read_stream(spark, data_dir, "risk_requests", pace)
    table = AppendTable(
        table_path(folder, "scores"), score_requests(create_empty_batch(submissions))
    )

    @releasing_stages
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(
            score_requests(stage(batch_df)) if version_path else batch_df, batch_id
        )

    # The stored ensemble is plain arithmetic, and scoring before deduplication keeps state rows narrow. A trained model
    # joins a category lookup table, and salting its hot keys needs counts that can only be computed on a batch.
    new_requests = deduplicate_stream(
        submissions if version_path else score_requests(submissions), REQUEST_ID
    )
    writer = new_requests.writeStream.outputMode("update").foreachBatch(write_batch)
    run_stream(spark, writer, folder, "scores", pace, has_large_state=True)
    return table.read()


def stream_daily_warnings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain counts of requests outside the training range, per day and fence column, in ``daily_warnings``."""
    folder = resolve_output_folder(spark, "stream_daily_warnings", output_dir)
    fences = _load_or_fit_fences(spark, data_dir, folder)
    count_structs = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS requests, count({name}) AS answered,"
        f" count_if({fences.is_below(name)}) AS below, count_if({fences.is_above(name)}) AS above)"
        for name in FENCE_COLUMNS
    )

    def compute_daily_counts(df: DataFrame) -> DataFrame:
        daily_df = df.groupBy("day").agg(F.expr(f"array({count_structs}) AS columns"))
        return daily_df.selectExpr("day", "inline(columns)")

    submissions = read_stream(spark, data_dir, "risk_requests", pace)
    requests = deduplicate_stream(
        submissions.selectExpr(REQUEST_ID, f"{_UTC_DAY} AS day", *FENCE_COLUMNS),
        REQUEST_ID,
    )
    return maintain_running_totals(
        requests,
        compute_daily_counts,
        ["day", "column_name"],
        folder,
        "daily_warnings",
        pace,
    )


def stream_vote_confusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each run's ensemble confusion matrix in ``confusion`` as member scores arrive independently."""
    cases = filter_labelled_cases(read_table(spark, data_dir, "validation_cases"))
    # A case with all member scores was completed in this batch if any member's score is new.
    has_new_member = " OR ".join(
        first_seen_in_batch(f"member = {literal(member)}") for member in MEMBERS
    )
    votes = vote(
        with_batch_time(read_stream(spark, data_dir, "member_scores", pace)),
        having=has_new_member,
    )

    def compute_batch_confusion(completed_votes: DataFrame) -> DataFrame:
        cases_in_range = cases.filter(build_range_predicate(completed_votes, "case_id"))
        return confusion_counts(
            completed_votes.join(cases_in_range, "case_id"), ["run_id"]
        )

    folder = resolve_output_folder(spark, "stream_vote_confusion", output_dir)
    return maintain_running_totals(
        votes,
        compute_batch_confusion,
        ["run_id", "actual", "predicted"],
        folder,
        "confusion",
        pace,
    )
