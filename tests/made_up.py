"""Small synthetic test tables. All respondents, answers and malformed lines are fictional."""

import json
import random
from datetime import UTC, datetime, timedelta
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from emberlens.functions.features import COMPANY_SIZES, SENIORITY_LEVELS
from emberlens.operators.voting import MEMBERS
from emberlens.schema import (
    FORM_SCHEMA,
    LEVELS,
    PROBABILITY_COLUMNS,
    RESPONSE_SCHEMA,
    TABLES,
    WEIGHT_COLUMNS,
)

EDGE_CASE_STRINGS = (
    *(
        "",
        " ",
        "NA",
        "None",
        " padded ",
        "remote",
        "it's",
        'say "hi"',
        '"',
        "a,b",
        "back\\slash",
        "ends\\",
        "#first",
    ),
    *(
        "two\nlines",
        "dos\r\nline",
        "mac\rline",
        "tab\t",
        "${spark.app.name}",
        "100%",
        "x" * 30_000,
    ),
    *("Café", "Café", "Ａ", "\U0001f600"),
)

_LINE_ITEM_SCHEMA = {
    **dict.fromkeys(("l_orderkey", "l_partkey", "l_suppkey"), "bigint"),
    "l_linenumber": "int",
    **dict.fromkeys(("l_quantity", "l_extendedprice", "l_discount", "l_tax"), "double"),
    **dict.fromkeys(("l_returnflag", "l_linestatus"), "string"),
    "l_shipdate": "timestamp",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "struct<low:bigint,high:bigint>": pa.struct(
        {"low": pa.int64(), "high": pa.int64()}
    ),
}
_CHOICES = {
    "gender": ("Female", "Male", "Other"),
    "country": ("Atlantis", "Lemuria", "Mu"),
    "job_role": ("Tester", "Tester", "Designer", "Analyst", "Writer"),
    "seniority_level": SENIORITY_LEVELS,
    "company_size": COMPANY_SIZES,
    "work_mode": ("Office", "Hybrid", "Remote"),
    "age": range(22, 60),
    "salary_usd": range(40_000, 120_000),
    "work_hours_per_week": range(35, 60),
}


def write_file(path, table_name, rows):
    columns = {**TABLES, "lineitem": _LINE_ITEM_SCHEMA}[table_name]
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir, **tables):
    for name, rows in tables.items():
        write_file(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def make_response(employee_id, **overrides):
    """Generate a plausible response whose burnout level is a noisy function of its stress score."""
    rng = random.Random(employee_id)
    defaults = {
        "string": ("a", "b", "c"),
        "bigint": range(8),
        "double": [tenths / 10 for tenths in range(10, 101)],
    }
    row = {
        name: rng.choice(_CHOICES.get(name, defaults[dtype]))
        for name, dtype in RESPONSE_SCHEMA.items()
    }
    score = (row["stress_score"] - 1) / 9 * 4 + rng.gauss(0, 0.2)
    level = LEVELS[min(3, max(0, int(score)))]
    return (
        row
        | {
            "employee_id": employee_id,
            "burnout_level": level,
            "job_change_intention": int(score > 2),
        }
        | overrides
    )


def _with_dirty_values(row, rng):
    def maybe_corrupt(name):
        if rng.random() > 0.12:
            return row[name]
        edge_cases = {
            "string": EDGE_CASE_STRINGS,
            "double": (nan, inf, -inf, 0.0, 0.5, 99.0),
            "bigint": (-2, -1, 0, 168),
        }
        return rng.choice([None, rng.choice(edge_cases[FORM_SCHEMA[name]])])

    return row | {name: maybe_corrupt(name) for name in FORM_SCHEMA}


def make_edge_case_responses():
    """Generate responses with about one-third duplicates, all-null and constant columns, and a missing level."""
    rng = random.Random(1)
    rows = [_with_dirty_values(make_response(i), rng) for i in range(-5, 230)]
    rows += [
        make_response(1000 + i, job_role=text, gender=text[:20])
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    rows += [
        make_response(2000 + i, burnout_level=label)
        for i, label in enumerate((None, "severe", "High ", "", "Unsure"))
    ]
    rows += [make_response(3000) | {"employee_id": 3500 - i} for i in range(140)]
    rows += [
        make_response(4000) | {"employee_id": 4000 + i, "stress_score": v}
        for i, v in enumerate((nan, None, inf))
    ]
    rows += [
        make_response(5000) | {"employee_id": 5000 + i, "meetings_per_day": v}
        for i, v in enumerate((-0.0, 0.0))
    ]
    rows += [
        make_response(6000) | {"employee_id": 6000 + i, "phq9_score": i}
        for i in range(2)
    ]
    rows += [
        make_response(
            7000,
            salary_usd=2**63 - 1,
            years_experience=2**63 - 1,
            vacation_days_taken=-(2**63),
        )
    ]
    for row in rows:
        row.update(team_size=None, industry=None, uses_therapy=1, autonomy_score=7.1)
        row["burnout_level"] = (
            "Low" if row["burnout_level"] == "Moderate" else row["burnout_level"]
        )
    rng.shuffle(rows)
    return rows


def make_edge_case_requests():
    rng = random.Random(2)
    midnight = datetime(2025, 9, 2, tzinfo=UTC)
    forms = [_with_dirty_values(make_response(i), rng) for i in range(60)]
    forms += [
        {},
        make_response(1, salary_usd=10**18, stress_score=1e6),
        make_response(2, country="Nowhere", gender="New"),
    ]
    timestamps = [
        midnight + timedelta(hours=i % 5 * 12, microseconds=i % 3 - 1)
        for i in range(len(forms))
    ]
    rows = [
        form | {"request_id": i, "submitted_at": timestamps[i]}
        for i, form in enumerate(forms)
    ]
    return [*rows, *[rows[3]] * 30, rows[0]]


def make_csv_line(employee_id, /, **overrides):
    return ",".join(
        str(value) for value in (make_response(employee_id) | overrides).values()
    )


def make_edge_case_lines():
    lines = [
        *(make_csv_line(i) for i in range(5)),
        *(
            None,
            "",
            " ",
            ",",
            "," * 35,
            make_csv_line(1),
            make_csv_line(2, age="NA"),
            make_csv_line(3, age="31.5"),
        ),
        *(
            make_csv_line(10, age=text)
            for text in (
                "47.0",
                "-0",
                "007",
                '"47"',
                " 4",
                "4 ",
                "+4",
                "4.",
                "1e3",
                "٤",
                "4\n",
            )
        ),
        *(
            make_csv_line(11, salary_usd=salary)
            for salary in (2**63 - 1, 2**63, -(2**63), f"{2**63 - 1}.00", "72k")
        ),
        *(
            make_csv_line(12, stress_score=text)
            for text in ('"6,5"', ".5", "inf", "NaN", "9" * 400, "6", "1d", '""')
        ),
        *(
            make_csv_line(13, job_role=text)
            for text in ('"a,""b"""', 'a"b', '"a"b', '"open', "a\\", '"None"', '"x\ny"')
        ),
        make_csv_line(
            14, job_role='"' + 'long, ""text"" ' * 5000 + '"', country="None to slight"
        ),
        *(
            make_csv_line(15, employee_id=""),
            make_csv_line(16, employee_id="n/a", age="x"),
            make_csv_line(17, employee_id="x"),
        ),
        *(
            make_csv_line(18) + ",",
            make_csv_line(19).rpartition(",")[0],
            make_csv_line(20, burnout_level=""),
            make_csv_line(21) + "\r",
        ),
    ]
    rows = [
        {"line_id": i, "file_name": f"{i // 5}.csv", "line_no": i % 5 + 2, "line": line}
        for i, line in enumerate(lines)
    ]
    return [
        *rows,
        {
            "line_id": -1,
            "file_name": "header.csv",
            "line_no": 1,
            "line": ",".join(RESPONSE_SCHEMA),
        },
    ]


def make_evaluation_edge_cases():
    """Generate four runs: run 1 has most cases, run 2 no CV folds, run 3 no holdout, and run 4 only two levels."""
    choice = random.Random(3).choice
    labels = {
        1: (*LEVELS, *LEVELS, None, "severe"),
        2: LEVELS,
        3: LEVELS,
        4: LEVELS[:2],
    }
    folds = {1: range(6), 2: [0], 3: range(1, 4), 4: range(2)}
    return [
        {
            "case_id": case_id,
            "run_id": run_id,
            "fold": choice(folds[run_id]),
            "actual": choice(labels[run_id]),
        }
        for case_id, run_id in enumerate([1] * 100 + [2, 3, 4] * 17)
    ]


def make_edge_case_scores():
    rng = random.Random(4)
    values = (0.1, 0.2, 0.3, 0.4) * 25 + (None, nan, inf)
    rows = [
        {"case_id": case_id, "member": member}
        | {name: rng.choice(values) for name in PROBABILITY_COLUMNS}
        for member in (*MEMBERS, "forest", "Logistic")
        for case_id in range(160)
        if rng.random() < 0.95
    ]
    rows += rows[::7]
    rng.shuffle(rows)
    return rows


def make_edge_case_views():
    views = [
        {"download": True},
        {"countries": [], "download": True},
        {
            "countries": ["Mu", "Mu", None, "Nowhere"],
            "group_column": "gender",
            "histogram_column": "uses_therapy",
        },
        {
            "job_roles": list(EDGE_CASE_STRINGS),
            "box_column": "stress_score",
            "download": True,
        },
        {"work_modes": [None], "download": False},
        {"age_range": {"low": 45, "high": 30}},
        {
            "age_range": {"low": None, "high": None},
            "group_column": "Gender",
            "histogram_column": "employee_id",
        },
        {
            "hours_range": {"low": 45, "high": 45},
            "histogram_column": "team_size",
            "box_column": "country",
        },
        {
            "age_range": {"low": None, "high": 40},
            "hours_range": {"low": 50, "high": None},
            "group_column": "",
        },
    ]
    return [view | {"view_id": view_id} for view_id, view in enumerate(views, -1)]


def make_edge_case_terms():
    rng = random.Random(5)
    terms = [
        *(
            {"feature": name}
            for name in (
                "intercept",
                "stress_score",
                "stress_score",
                "log_team_size",
                "overworked",
            )
        ),
        *(
            {"feature": name}
            for name in ("country", "seniority_level", "phq9_score", "Age")
        ),
        *(
            {"feature": "job_role", "category": text}
            for text in ("Tester", "Tester", *EDGE_CASE_STRINGS[:8])
        ),
        *(
            {"feature": "country", "category": name}
            for name in ("Mu", *(f"Land {n}" for n in range(70)))
        ),
        {"feature": "age", "category": "30"},
        {"feature": "gender", "category": "Male", "threshold": 1.0},
        {"feature": "gender", "threshold": 1.0},
        {"feature": "work_hours_per_week", "threshold": 45.0},
        {"feature": "age", "threshold": nan},
        {"feature": "age", "w_low": inf},
    ]
    rows = [
        {"member": member}
        | {name: rng.gauss(0, 0.3) for name in ("fill", *WEIGHT_COLUMNS)}
        | term
        for member in MEMBERS[:2]
        for term in terms
    ]
    rows.append(rows[0] | {"member": "all skipped", "fill": nan})
    return [row | {"term_id": term_id} for term_id, row in enumerate(rows)]
