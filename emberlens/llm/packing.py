"""Sequence packing for training, as vector bin packing (Panigrahy, Talwar, Uyeda and Wieder, 2011).

A sequence has three capacities: tokens, segments and loss tokens. It is filled greedily with the example whose
demand has the largest weighted dot product with the remaining capacity, so a sequence that is low on one capacity
favours examples that mostly use the others. Examples are packed in random groups of a few thousand, which costs
at most one partially filled sequence per group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.functions.sql import quoted
from emberlens.llm.frames import let, materialize, unwrap_struct, wrap_in_struct
from emberlens.llm.ragged import run_offsets
from emberlens.llm.tokenization import ID_BYTES, Tokenizer
from emberlens.workspace import releasing_stages


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


def tokenize_instruction_pairs(pairs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``prompt`` and ``response`` with their ``token_ids`` and a ``loss_mask`` that is '1' for the response.

    Each text is terminated with the EOS token id. Null text is treated as empty.
    """
    token_cols = {
        name: tokenizer.token_ids(F.col(name)) for name in ("prompt", "response")
    }
    mask_parts = [
        F.expr(f"repeat('{mask_bit}', int(length({name}) / {ID_BYTES}))")
        for mask_bit, name in enumerate(token_cols)
    ]
    return unwrap_struct(
        wrap_in_struct(pairs, **token_cols),
        token_ids=F.concat(*token_cols),
        loss_mask=F.concat(*mask_parts),
    ).drop(*token_cols)


def chunk_examples(
    examples: DataFrame, limits: SequenceLimits, is_masked: bool = False
) -> DataFrame:
    """Split each example's ``token_ids`` into chunks that fit a sequence. Examples that already fit are not split.

    Adds each chunk's ``start``, ``length`` and ``loss_tokens``, and the example's ``total_tokens``. If ``is_masked``,
    the ``loss_mask`` string is split the same way and only tokens marked '1' count towards the loss; otherwise all
    tokens do. Examples with null or empty token ids produce no chunks.
    """
    mask = F.coalesce("loss_mask", F.lit("")) if is_masked else F.lit("")
    total_tokens = F.expr(f"int(length(token_ids) div {ID_BYTES})")
    example_struct = F.struct(
        "token_ids", mask.cast("binary").alias("mask"), total_tokens.alias("total")
    )

    def count_loss_tokens(loss_mask: Column, length: Column) -> Column:
        return (
            F.regexp_count(loss_mask.cast("string"), F.lit("1"))
            if is_masked
            else length
        ).cast("long")

    def build_chunk(example: Column, start: Column, chunk_size: Column) -> Column:
        length = F.least(chunk_size, example["total"] - start)
        chunk_mask = example["mask"].substr(start + 1, length)
        fields = {
            "start": start.cast("long"),
            "length": length.cast("long"),
            "loss_tokens": count_loss_tokens(chunk_mask, length),
            "total_tokens": example["total"].cast("long"),
            "token_ids": example["token_ids"].substr(
                start * ID_BYTES + 1, length * ID_BYTES
            ),
            **({"loss_mask": chunk_mask.cast("string")} if is_masked else {}),
        }
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    def split_example(example: Column) -> Column:
        within_loss_limit = (
            count_loss_tokens(example["mask"], example["total"]) <= limits.loss_tokens
        )
        max_chunk_size = F.when(within_loss_limit, limits.tokens).otherwise(
            min(limits.tokens, limits.loss_tokens)
        )
        last_index = example["total"] - 1

        def build_chunks(chunk_size: Column) -> Column:
            return F.transform(
                F.sequence(F.lit(0), last_index, chunk_size),
                lambda start: build_chunk(example, start, chunk_size),
            )

        return let(max_chunk_size, build_chunks)

    wrapped = wrap_in_struct(
        examples, pieces=F.when(total_tokens > 0, let(example_struct, split_example))
    )
    # Avoid copying the full example into each of its chunks.
    for name in ("token_ids", "loss_mask")[: 1 + is_masked]:
        wrapped = wrapped.withColumn("row", F.col("row").withField(name, F.lit(False)))
    # With a plain explode, Spark would infer a filter that chunks every example a second time.
    chunks = wrapped.select("row", F.explode_outer("pieces").alias("piece")).filter(
        "piece IS NOT NULL"
    )
    return unwrap_struct(
        chunks,
        **{
            name: F.col("piece")[name] for name in chunks.schema["piece"].dataType.names
        },
    )


@releasing_stages
def pack(
    pieces: DataFrame,
    limits: SequenceLimits,
    key: Sequence[str] = ("doc_id", "start"),
    group_rows: int = 4096,
) -> DataFrame:
    """Pack rows by ``length`` and ``loss_tokens``, adding a ``sequence_id`` and a contiguous, zero-based ``offset``.

    Every row is assigned exactly once, including duplicates and rows with a null ``key``; null sizes count as 0. The
    key determines grouping and breaks ties, so results are deterministic. Sequence ids are unique but not consecutive.
    Raises if a single row exceeds a limit, so call ``chunk_examples`` first. Empty input returns no rows.
    """
    size_cols = {
        name: F.greatest(F.col(name).cast("long"), F.lit(0))
        for name in ("length", "loss_tokens")
    }
    wrapped = materialize(
        wrap_in_struct(
            pieces, lot=F.xxhash64(*map(quoted, key), *size_cols.values()), **size_cols
        )
    )
    oversized_count_expr = (
        f"count_if(length > {limits.tokens} OR loss_tokens > {limits.loss_tokens})"
    )
    row_count, oversized_count = wrapped.selectExpr(
        "count(*)", oversized_count_expr
    ).first()
    if oversized_count:
        raise ValueError(
            f"{oversized_count:,} rows do not fit into a sequence of their own."
        )
    num_groups = max(math.ceil(row_count / group_rows), 1)

    def pack_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for table in _rebatch(batches, 2 * group_rows):
            demands = np.column_stack(
                [table["length"], np.ones(len(table), np.int64), table["loss_tokens"]]
            )
            bin_ids, offsets = pack_bins(demands, np.array(astuple(limits)))
            sequence_ids = (num_sequences + bin_ids) * num_groups + group_key[0].as_py()
            num_sequences += bin_ids.max() + 1
            yield from pa.table(
                {"row": table["row"], "sequence_id": sequence_ids, "offset": offsets}
            ).to_batches()

    grouped = wrapped.withColumn("group", F.pmod("lot", F.lit(num_groups))).repartition(
        "group"
    )
    schema = wrapped.selectExpr(
        "row", "0L AS sequence_id", "0L AS offset"
    ).schema.toNullable()
    packed = (
        grouped.sortWithinPartitions("group", "lot")
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )
    return unwrap_struct(
        packed, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(
    packed: DataFrame, limits: SequenceLimits, pad_id: int = 0, is_masked: bool = False
) -> DataFrame:
    """Return one row per sequence: padded ``token_ids`` and ``loss_mask``, and ``segment_lengths`` for attention."""
    mask_expr = (
        "rpad(loss_mask, int(length), '0')" if is_masked else "repeat('1', int(length))"
    )
    segments_expr = f"sort_array(collect_list(struct(offset, length, token_ids, {mask_expr} AS mask))) AS segments"
    token_ids_expr = (
        "aggregate(segments.token_ids, X'', (so_far, next) -> concat(so_far, next))"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.expr(segments_expr))
        .selectExpr(
            "sequence_id",
            f"rpad({token_ids_expr}, {limits.tokens * ID_BYTES}, X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}') AS token_ids",
            f"rpad(array_join(segments.mask, ''), {limits.tokens}, '0') AS loss_mask",
            "segments.length AS segment_lengths",
        )
    )


def pack_bins(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin id for each row of ``demands`` and its offset along the bin's first dimension.

    Each dimension is weighted by its mean demand. Identical demand vectors are grouped into one item type.
    """
    order = np.lexsort(demands.T[::-1])
    type_offsets = run_offsets(*demands[order].T)
    unique_demands = demands[order[type_offsets[:-1]]].T.copy()
    next_index_by_type = type_offsets[:-1].copy()
    weighted_demands = (
        unique_demands * (demands.mean(axis=0) / capacity.astype(float) ** 3)[:, None]
    )
    is_available = np.ones(unique_demands.shape[1], bool)

    bin_ids = np.empty(len(demands), np.int64)
    offsets = np.empty(len(demands), np.int64)
    bin_id, remaining_capacity = 0, capacity
    for _ in range(len(demands)):
        fits = is_available & (unique_demands <= remaining_capacity[:, None]).all(
            axis=0
        )
        if not fits.any():
            bin_id = bin_id + 1
            remaining_capacity = capacity
            fits = is_available
        item_type = np.where(fits, remaining_capacity @ weighted_demands, -1).argmax()
        item = order[next_index_by_type[item_type]]
        bin_ids[item], offsets[item], remaining_capacity = (
            bin_id,
            capacity[0] - remaining_capacity[0],
            remaining_capacity - unique_demands[:, item_type],
        )
        next_index_by_type[item_type] += 1
        is_available[item_type] = (
            next_index_by_type[item_type] < type_offsets[item_type + 1]
        )
    return bin_ids, offsets


def _rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Yield tables of ``batch_size`` rows, then any remainder. Only groups with many duplicate rows span several."""
    buffered = None
    for batch in batches:
        buffered = pa.Table.from_batches(
            [*(buffered.to_batches() if buffered else ()), batch]
        )
        while len(buffered) >= batch_size:
            yield buffered[:batch_size]
            buffered = buffered[batch_size:]
    if buffered:
        yield buffered
