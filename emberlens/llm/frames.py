"""Shared Spark helpers for corpus operators: staging DataFrames and running Arrow UDFs on size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from emberlens.llm.ragged import list_offsets, run_offsets
from emberlens.workspace import session_defaults, stage

# A task's intermediate arrays use roughly 20 times as much memory as the input text.
SLICE_BYTES = 4 << 20
_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

ColumnBatch = Mapping[str, Any]


def materialize(df: DataFrame) -> DataFrame:
    """Stage ``df`` in the shared directory and delete its shuffle files without waiting for garbage collection."""
    with session_defaults(df.sparkSession, _SHUFFLE_CLEANUP):
        return stage(df, compression="zstd")


def wrap_in_struct(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``temp_columns`` alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unwrap_struct(wrapped_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Restore the columns nested by ``wrap_in_struct`` and append ``new_columns``, replacing any of the same name."""
    retained_names = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    fields = [F.col("row").getField(name).alias(name) for name in retained_names]
    return wrapped_df.select(
        *fields, *(column.alias(name) for name, column in new_columns.items())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), body)[0]


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_slices(columns: Iterable[pa.Array]) -> Iterator[slice]:
    """Yield row slices of roughly ``SLICE_BYTES`` each. A single text is never split."""
    row_sizes = sum(_row_bytes(column) for column in columns)
    for start, stop in pairwise(
        run_offsets(np.cumsum(row_sizes) // SLICE_BYTES).tolist()
    ):
        yield slice(start, stop)
    pa.default_memory_pool().release_unused()


def _row_bytes(column: pa.Array) -> np.ndarray:
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_list(column.type):
        items = column.flatten()
        return np.diff(list_offsets(column)) * (items.nbytes // max(len(items), 1))
    return np.zeros(len(column), np.int64)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each size-bounded slice of ``df``. Each call may return any number of rows."""
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch.columns):
                yield pa.RecordBatch.from_pydict(func(batch[rows]), output_schema)

    return df.mapInArrow(map_partition, schema)


def make_text_udf(
    init_task: Callable[[], Callable[..., pa.Array]], result_type: str, *columns: Column
) -> Column:
    """Apply an Arrow UDF to ``columns`` slice by slice. ``init_task`` creates the function once per task."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))
    func_cache = []

    def run(*arrays: pa.Array) -> pa.Array:
        if not func_cache:
            func_cache.append(init_task())
        results = [
            func_cache[0](*(array[rows] for array in arrays)).cast(arrow_type)
            for rows in iter_slices(arrays)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # The UDF is deterministic, but marking it otherwise stops Spark from re-evaluating it for a filter on its result.
    return F.arrow_udf(run, result_type).asNondeterministic()(*columns)
