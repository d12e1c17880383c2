"""Helpers for reading tables as streams and running checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberlens.schema import TABLES, to_ddl
from emberlens.sources import files
from emberlens.sources.tables import (
    nullify_non_finite,
    publish,
    read_published,
    table_path,
)
from emberlens.streaming.tables import MergeTable
from emberlens.workspace import cached, session_defaults, create_small_df

# State with one entry per id must stay off the JVM heap, so store it in RocksDB.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Without an ``interval``, such as '1 minute', the stream processes available data and stops."""

    files_per_batch: int = 10_000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, data_dir: str, name: str, trigger_config: Pace
) -> DataFrame:
    """Read a declared table as a file stream, replacing NaN and infinities with null."""
    reader = spark.readStream.schema(to_ddl(TABLES[name])).option(
        "maxFilesPerTrigger", trigger_config.files_per_batch
    )
    # A plain path must be a folder, whereas a glob pattern can also match a single file.
    return nullify_non_finite(reader.parquet(table_path(data_dir, f"{{{name}}}")))


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    name: str,
    trigger_config: Pace,
    has_large_state: bool = False,
) -> None:
    """Run the query ``name``, resuming from its checkpoint in ``folder``.

    After a failure the last batch is replayed with the same batch id, so the sink must be idempotent.
    """
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    # A query copies the session's settings when it starts.
    with session_defaults(spark, _LARGE_STATE_SETTINGS if has_large_state else {}):
        query = (
            writer.trigger(**trigger_kwargs)
            .option("checkpointLocation", f"{folder}/checkpoints/{name}")
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_summary_table(
    aggregated_df: DataFrame,
    finalize: Callable[[DataFrame], DataFrame],
    folder: str,
    name: str,
    trigger_config: Pace,
) -> DataFrame:
    """Overwrite the small table ``name`` with the finalized full aggregate after every batch, and return the table."""
    spark = aggregated_df.sparkSession
    writer = aggregated_df.writeStream.foreachBatch(
        lambda batch_df, _: publish(finalize(batch_df), folder, name)
    )
    run_stream(spark, writer.outputMode("complete"), folder, name, trigger_config)
    return _read_published_or_default(
        finalize(create_empty_batch(aggregated_df)), folder, name
    )


def maintain_running_totals(
    updates: DataFrame,
    compute_counts: Callable[[DataFrame], DataFrame],
    group_cols: Sequence[str],
    folder: str,
    name: str,
    trigger_config: Pace,
) -> DataFrame:
    """Accumulate per-batch counts from a stateful update-mode stream in the small table ``name``, and return it."""
    empty_df = compute_counts(create_empty_batch(updates))
    sum_exprs = [
        F.sum(column).alias(column) for column in empty_df.drop(*group_cols).columns
    ]
    totals = MergeTable(
        f"{folder}/{name}_by_batch",
        empty_df,
        lambda counts: counts.groupBy(*group_cols).agg(*sum_exprs),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is only committed once the batch is fully consumed, which a replayed batch or a join may skip.
        with cached(batch_df):
            batch_df.count()
            totals.add(compute_counts(batch_df), batch_id)
        publish(totals.read(), folder, name)

    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch)
    run_stream(
        updates.sparkSession, writer, folder, name, trigger_config, has_large_state=True
    )
    return _read_published_or_default(empty_df, folder, name)


def _read_published_or_default(
    default_df: DataFrame, folder: str, name: str
) -> DataFrame:
    spark = default_df.sparkSession
    if files.exists(spark, table_path(folder, name)):
        return read_published(spark, folder, name)
    return default_df


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the schema of ``stream``."""
    return create_small_df(stream.sparkSession, [], to_ddl(dict(stream.dtypes)))
