"""Streaming deduplication for queries that run in update mode.

``dropDuplicates`` on a stream shuffles every duplicate of a row to the one task that holds its state. An aggregation
combines duplicates within each input partition first, and can track which batches they appeared in: in a stream,
``current_timestamp`` is the batch timestamp, which stays the same when a batch is replayed after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberlens.functions.sql import to_aliased_columns


def with_batch_time(stream: DataFrame) -> DataFrame:
    return stream.selectExpr("*", "current_timestamp() AS _batch_time")


def first_seen_in_batch(condition: str = "true") -> str:
    """Build an aggregate over ``with_batch_time`` rows that is true if ``condition`` is met in this batch only."""
    seen_at = f"if({condition}, _batch_time, NULL)"
    return f"(min({seen_at}) = current_timestamp() AND max({seen_at}) = current_timestamp())"


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key``, in the batch where it first appears. Rows that share a key must be exact duplicates."""
    agg_exprs = {name: f"first({name})" for name in stream.columns if name != key}
    aggregated_df = (
        with_batch_time(stream)
        .groupBy(key)
        .agg(*to_aliased_columns({**agg_exprs, "_is_new": first_seen_in_batch()}))
    )
    return aggregated_df.filter("_is_new").select(stream.columns)
