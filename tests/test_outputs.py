"""Tests for batch job side outputs, rerun behaviour and rejection of invalid input."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from emberlens import cli
from emberlens.plans import (
    home,
    ingest,
)
from emberlens.schema import RESPONSE_SCHEMA
from emberlens.sources.tables import read_responses
from tests import made_up
from tests.comparison import collect_rows


def test_home_page_cards_show_summary_metrics(spark, tmp_path):
    rows = [
        made_up.make_response(
            1, burnout_level="Severe", stress_score=12.0, work_hours_per_week=51
        ),
        *(
            made_up.make_response(i, burnout_level="High", work_hours_per_week=40)
            for i in range(2, 1001)
        ),
    ]
    data_dir = made_up.write_tables(tmp_path, survey_responses=rows, run_reports=[])
    cards = {
        row.card: (row.text, row.fill_pct)
        for row in home.home_page_cards(spark, data_dir).collect()
    }
    assert cards["total"] == ("1,000", None)
    assert cards["severe_pct"] == ("0.1%", pytest.approx(0.1))
    assert cards["stress_severe"] == ("12.0/10", 100)
    assert cards["stress_low"] == cards["model_accuracy_pct"] == (None, None)


def test_table_can_be_read_from_csv(spark, tmp_path):
    lines = [
        made_up.make_csv_line(1, age="47.0", job_role='"a,""b"""', country="NA"),
        made_up.make_csv_line(2, stress_score=""),
    ]
    csv_path = tmp_path / "survey_responses.csv"
    csv_path.write_text("\n".join([",".join(RESPONSE_SCHEMA), *lines]))
    expected = [
        made_up.make_response(1, age=47, job_role='a,"b"', country=None),
        made_up.make_response(2, stress_score=None),
    ]
    assert collect_rows(read_responses(spark, str(tmp_path))) == expected

    csv_path.write_text(
        "\n".join(
            [",".join(RESPONSE_SCHEMA), made_up.make_csv_line(3, salary_usd="72k")]
        )
    )
    with pytest.raises(Exception, match="Not a bigint in column salary_usd: 72k"):
        read_responses(spark, str(tmp_path)).collect()


def test_line_numbers_are_sequential_across_file_splits(session, tmp_path):
    ids_by_file = {"b.csv": range(1500), "a.csv": range(2000, 2003), "c.csv": []}
    for name, ids in ids_by_file.items():
        lines = [made_up.make_csv_line(i, age="old" if i == 1400 else 30) for i in ids]
        (tmp_path / name).write_text(
            "\r\n".join([",".join(RESPONSE_SCHEMA), *lines]), newline=""
        )
    accepted = dict(
        ingest.ingest_survey_csv(session, str(tmp_path))
        .select("employee_id", "line_id")
        .collect()
    )
    assert accepted == {2000: 2, 2001: 3, 2002: 4} | {
        i: i + 6 for i in range(1500) if i != 1400
    }
    assert ingest.csv_rejected_lines(session, str(tmp_path)).collect() == [
        (1406, "b.csv", 1402, "bad_number", "age")
    ]


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.JOBS_BY_NAME if f"`{name}`" not in readme] == []
