"""Staging, caching and checkpointing of intermediate tables, and size checks for choosing an execution strategy."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import wraps
from posixpath import basename, dirname
from typing import Any

import pyarrow as pa
from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberlens.sources import files

SMALL_TABLE_SETTING = "spark.emberlens.smallTableBytes"
_DEFAULT_SMALL_TABLE_BYTES = 32 << 20
_MAX_CONCURRENT_JOBS = 8
_MAX_PARTITIONS = 1 << 20

_job_staging_paths: ContextVar[dict[str, SparkSession]] = ContextVar("stages_of_job")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="emberlens-")
        files.remove_at_exit(spark, temp_dir)
        sc.setCheckpointDir(temp_dir)
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, job: str, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique folder for this run of ``job``."""
    return (
        str(output_dir).rstrip("/") if output_dir else _unique_folder_path(spark, job)
    )


def _unique_folder_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_folder(spark)}/emberlens/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame, **options: str) -> DataFrame:
    """Materialize ``df`` as a staging table in the shared folder and return a DataFrame that reads it.

    Unlike a cache, the table survives executor loss, and later passes read only the columns they need.
    It is removed by ``releasing_stages``, or at the latest when the application exits.
    """
    return _write_staging_table(df, **options)[0]


def _write_staging_table(df: DataFrame, **options: str) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = _unique_folder_path(spark, "stage")
    df.write.options(**options).parquet(path)
    files.remove_at_exit(spark, path)
    _job_staging_paths.get({})[path] = spark
    return spark.read.schema(df.schema).parquet(path), path


def releasing_stages[**P, R](job: Callable[P, R]) -> Callable[P, R]:
    """Decorate ``job`` to remove its staging tables on exit, except those read by the DataFrame it returns.

    Ownership of the remaining tables passes to the enclosing job, if there is one.
    """

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        staging_paths, result = {}, None
        token = _job_staging_paths.set(staging_paths)
        try:
            result = job(*args, **kwargs)
            return result
        finally:
            _job_staging_paths.reset(token)
            input_files = (
                result.inputFiles()
                if staging_paths and isinstance(result, DataFrame)
                else ()
            )
            referenced_folders = {basename(dirname(file)) for file in input_files}
            for path, spark in staging_paths.items():
                if basename(path) in referenced_folders:
                    _job_staging_paths.get({})[path] = spark
                else:
                    files.remove(spark, path)

    return wrapper


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of the block, skipping any that the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class Checkpoints(AbstractContextManager):
    """Manages an iterative job's state, caching it for speed and checkpointing it to survive executor loss."""

    def __init__(self, spark: SparkSession, interval: int = 1):
        folder = get_shared_folder(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        self._spark = spark
        self._interval = interval
        self._steps = 0
        self._cached: list[RDD] = []
        self._checkpoint: str | None = None

    def advance(self, state: RDD) -> RDD:
        """Cache ``state``, which is derived from the previous state, and checkpoint it once per interval.

        Between checkpoints, the caller's next action materializes it, so the previous state stays cached one more step.
        """
        self._cached.append(state.persist(StorageLevel.MEMORY_AND_DISK))
        self._steps += 1
        self._uncache(keep=2)
        if self._steps % self._interval == 0:
            state.checkpoint()
            state.count()
            self._uncache(keep=1)
            self._switch_to(state.getCheckpointFile())
        return state

    def __exit__(self, *exc_info: object) -> None:
        self._uncache(keep=0)
        self._switch_to(None)

    def _uncache(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def _switch_to(self, checkpoint_path: str | None) -> None:
        if self._checkpoint:
            files.remove(self._spark, self._checkpoint)
        self._checkpoint = checkpoint_path


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or their partitioning.

    Spark fuses row-wise operators into one method, and the JVM won't JIT-compile methods over 8000 bytes, which a few
    operators over dozens of columns reach. Coalescing to a higher partition count moves no data but ends the method.
    """
    return df.coalesce(_MAX_PARTITIONS)


def task_slots(spark: SparkSession) -> int:
    """Return the cluster's target number of concurrent tasks, even while executors are still being added."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with a flag for whether it is small enough to broadcast or to sort in a single task."""

    frame: DataFrame
    is_small: bool

    @classmethod
    def staged(cls, df: DataFrame) -> SizedTable:
        """Stage ``df`` without compression or dictionary encoding, so that file size reflects raw data size."""
        staged_df, path = _write_staging_table(
            df, **{"compression": "none", "parquet.enable.dictionary": "false"}
        )
        max_bytes = int(
            df.sparkSession.conf.get(
                SMALL_TABLE_SETTING, str(_DEFAULT_SMALL_TABLE_BYTES)
            )
        )
        return cls(staged_df, files.size_in_bytes(df.sparkSession, path) <= max_bytes)

    def summary(self, df: DataFrame) -> SizedTable:
        """Wrap ``df``, an aggregate of this table. It is only staged and measured if this table is large."""
        return SizedTable(df, True) if self.is_small else SizedTable.staged(df)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect job parameters that are expected to be small. Raises rather than truncating above ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}.")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
