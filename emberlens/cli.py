"""Run any job from the command line: ``python -m emberlens JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from emberlens.plans import (
    cleaning,
    evaluation,
    experiments,
    explore,
    features,
    forms,
    home,
    ingest,
    profiling,
    reports,
    scoring,
    splits,
    training,
)
from emberlens.session import build_session
from emberlens.streaming import jobs as streaming
from emberlens.streaming.runner import Pace

_JOB_MODULES = (
    *(ingest, cleaning, profiling, features, splits, experiments, training, evaluation),
    *(home, explore, reports, forms, scoring, streaming),
)

JOBS_BY_NAME: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
    if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
}
"""Job registry: public functions in the job modules whose first parameters are ``spark`` and ``data_dir``."""

# argparse settings for job parameters that are neither strings nor numbers.
_OPTIONS = {
    "columns": {"nargs": "+", "metavar": "COLUMN"},
    "feature_columns": {"nargs": "+", "metavar": "COLUMN"},
    "sliders": {"nargs": "+", "metavar": "COLUMN"},
    "weights": {"type": json.loads, "metavar": "JSON"},
    "pace": {"type": lambda interval: Pace(interval=interval), "metavar": "INTERVAL"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="emberlens", description="Workplace-burnout analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS_BY_NAME.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--result",
            metavar="PATH",
            help="write the result as Parquet instead of showing it",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            is_number = isinstance(parameter.default, int | float)
            arg_spec = _OPTIONS.get(
                parameter.name, {"type": type(parameter.default) if is_number else str}
            )
            is_required = parameter.default is parameter.empty
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag, default=argparse.SUPPRESS, required=is_required, **arg_spec
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = JOBS_BY_NAME[options.pop("job")]
    output_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("emberlens").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
