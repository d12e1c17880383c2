"""Multiclass gradient-boosted trees, with any number of fits sharing each pass over the data.

Spark ML's GBT classifier is binary only, has no leaf regularisation, and runs a job per tree level, class and fit:
a search over 50 fits would take about 100,000 jobs. Here a single job produces one tree for every fit.

- Rows are binned and checkpointed once, and stay on the executors in blocks. Only the margins change.
- Each pass computes residual histograms per block, aggregates them by fit, and selects splits on the reducers.
- Features with few distinct bin combinations are bundled, so one scan builds all their histograms.
- Tree growth is pipelined: each fit has one partial tree at every depth. A pass adds a level to each and completes
  the oldest.
- Each tree's splits target one class, chosen round-robin. Its leaves take a regularised Newton step for all classes,
  using residuals that include every earlier tree.

The training loop uses the RDD API because its records are matrices, and because query planning would double the
runtime of each pass.
"""

from __future__ import annotations

import logging
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.ml.param import Param, Params
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from emberlens.learning.blocks import (
    MAX_BINS,
    MarginFunction,
    Tree,
    lists_to_matrix,
    to_bins,
    tree_margins,
)
from emberlens.learning.margin_model import MarginModel
from emberlens.learning.training_data import Matrix
from emberlens.learning.tree_growth import (
    Block,
    BlockMargins,
    Boosting,
    Growth,
    Outcome,
    Sums,
    add_sums,
    joined_blocks,
    measure_all,
    with_trees,
)
from emberlens.operators.splits import SEED, draw, random_bucket
from emberlens.schema import RESPONSE_ID
from emberlens.workspace import Checkpoints, run_concurrently

log = logging.getLogger(__name__)

BLOCK_ROWS_SETTING = "spark.emberlens.boostingBlockRows"
_DEFAULT_BLOCK_ROWS = 20_000
# With fewer blocks than this, shuffling a shard's histograms costs about as much as computing them.
_BLOCKS_PER_SHARD = 16

# When computing bin edges, values are rounded up to this many significant bits to bound their cardinality.
_SKETCH_DIGITS = 12
_EARLY_STOPPING_ROUNDS = 10
_PASSES_PER_CHECKPOINT = 16
_HISTOGRAMS_PER_REDUCER = 32

BinEdges = Sequence[Sequence[float]]


class BoostedTreesModel(MarginModel):
    """A tree ensemble over binned features. Margins are the sum of the leaf values."""

    edges = Param(Params._dummy(), "edges", "the bin edges of each feature slot")
    trees = Param(Params._dummy(), "trees", "the splits and the leaves of each tree")

    @classmethod
    def of(cls, edges: BinEdges, trees: Sequence[Tree]) -> BoostedTreesModel:
        return cls()._set(
            edges=edges,
            trees=[[splits.tolist(), leaves.tolist()] for splits, leaves in trees],
        )

    def margins(self) -> MarginFunction:
        trees = [
            (np.int32(splits), np.float32(leaves))
            for splits, leaves in self.getOrDefault("trees")
        ]
        return partial(tree_margins, self.getOrDefault("edges"), trees)


@dataclass
class _FitState:
    """Training state of one fit. ``losses[i]`` is the validation loss of its first ``i`` trees.

    A fit on the full data has no validation set, so it takes its tree count from ``trial``, the early-stopping fit
    trained alongside it.
    """

    matrix: Matrix
    growth: Growth
    trial: _FitState | None = None
    trees: list[Tree] = field(default_factory=list)
    losses: list[float] = field(default_factory=list)

    def record(self, result: Outcome) -> None:
        self.growth.passes += 1
        self.growth.saplings = result.saplings
        if result.completed:
            self.trees.append(result.completed)
            if result.loss is not None:
                self.losses.append(result.loss)

    @property
    def has_stalled(self) -> bool:
        losses = (self.trial or self).losses
        return (
            min(losses[:-_EARLY_STOPPING_ROUNDS], default=math.inf)
            - min(losses, default=0)
            < self.growth.settings.min_gain
        )

    @property
    def is_done(self) -> bool:
        return self.has_stalled or len(self.trees) >= self.growth.settings.max_rounds

    @property
    def best_trees(self) -> list[Tree]:
        return (
            self.trees[: max(1, int(np.argmin((self.trial or self).losses)))]
            if self.has_stalled
            else self.trees
        )


@dataclass(frozen=True)
class _PartitionLayout:
    """Assigns row blocks to shards and fits to lanes (groups of fits). Each task processes one lane on one shard.

    Shard size does not grow with the table. Each lane replicates the blocks, so multiple lanes are used only when
    sharding across all cores would make the shards too small. Given enough blocks, the ``lined_up`` matrices are
    concatenated and range-partitioned, so each task handles few matrices; otherwise every shard holds part of every
    matrix.
    """

    blocks: int
    shards: int
    lanes: int
    lined_up: int = 1

    @classmethod
    def of(
        cls, spark: SparkSession, size: int, fits: int, num_matrices: int = 1
    ) -> _PartitionLayout:
        num_blocks = math.ceil(
            size / int(spark.conf.get(BLOCK_ROWS_SETTING, str(_DEFAULT_BLOCK_ROWS)))
        )
        num_cores = spark.sparkContext.defaultParallelism
        if (
            shards_per_core := num_matrices
            * num_blocks
            // (num_cores * _BLOCKS_PER_SHARD)
        ):
            return cls(
                num_blocks,
                shards=shards_per_core * num_cores,
                lanes=1,
                lined_up=num_matrices,
            )
        lanes_needed = min(
            fits, num_cores, math.ceil(num_cores * _BLOCKS_PER_SHARD / num_blocks)
        )
        num_shards = min(num_blocks, num_cores // lanes_needed)
        return cls(num_blocks, num_shards, lanes=min(fits, num_cores // num_shards))

    @property
    def tasks(self) -> int:
        return self.shards * self.lanes

    def deal_fits(self, fits: Iterable[int]) -> dict[int, list[int]]:
        """Group fits by lane, omitting empty lanes. Folds of one config have similar runtimes and are spread out."""
        fits_by_lane = {}
        for index in fits:
            fits_by_lane.setdefault(index % self.lanes, []).append(index)
        return fits_by_lane


def fit_boosted_trees(
    requests: Sequence[tuple[Boosting, Matrix]],
    seed: int = SEED,
    trials_only: bool = False,
) -> list[BoostedTreesModel]:
    """Train a model per (config, matrix) pair on all training rows, with the tree count set by an early-stopping trial.

    ``trials_only`` returns the trial models instead, which are sufficient for comparing configs at half the cost.
    """
    if not requests:
        return []
    spark = requests[0][1].fitted.sparkSession
    matrices = list(dict.fromkeys(matrix for _, matrix in requests))
    edges = dict(
        zip(
            matrices,
            run_concurrently(
                spark, [partial(_compute_bin_edges, matrix) for matrix in matrices]
            ),
            strict=True,
        )
    )
    fits, output_fits = [], []
    for config, matrix in requests:
        trial = None
        if config.stopping_share:
            fits.append(
                trial := _FitState(
                    matrix,
                    Growth(config, seed, len(edges[matrix]), config.stopping_share),
                )
            )
        if not (trial and trials_only):
            fits.append(
                _FitState(matrix, Growth(config, seed, len(edges[matrix])), trial)
            )
        output_fits.append(fits[-1])
    _run_training_passes(spark, fits, edges, seed)
    return [
        BoostedTreesModel.of(edges[fit.matrix], fit.best_trees) for fit in output_fits
    ]


def _run_training_passes(
    spark: SparkSession,
    fits: Sequence[_FitState],
    edges: Mapping[Matrix, BinEdges],
    seed: int,
) -> None:
    """Run passes until every fit is done. Blocks and margins are co-partitioned, so their union co-locates them."""
    layout = _PartitionLayout.of(
        spark, max(matrix.size for matrix in edges), len(fits), len(edges)
    )
    fits_by_lane = [
        layout.deal_fits(i for i, fit in enumerate(fits) if fit.matrix is matrix)
        for matrix in edges
    ]
    partition_jobs = [
        partial(_partition_blocks, *item, n, fits_by_lane[n], layout, seed)
        for n, item in enumerate(edges.items())
    ]
    partitioned_rdd = spark.sparkContext.union(
        run_concurrently(spark, partition_jobs)
    ).partitionBy(layout.tasks)
    merged_rdd = partitioned_rdd.mapPartitions(
        lambda partition: joined_blocks(block for _, block in partition),
        preservesPartitioning=True,
    )
    class_counts = [len(matrix.classes) for matrix in edges]
    num_shards = layout.shards

    def init_margins(
        partition_id: int, partition: Iterable[Block]
    ) -> Iterator[BlockMargins]:
        for block in partition:
            zeros = np.zeros(
                (class_counts[block.key[0]], len(block.classes)), np.float32
            )
            yield BlockMargins(
                block.key,
                dict.fromkeys(
                    fits_by_lane[block.key[0]][partition_id // num_shards], zeros
                ),
            )

    with (
        Checkpoints(spark) as block_checkpoints,
        Checkpoints(spark, _PASSES_PER_CHECKPOINT) as margin_checkpoints,
    ):
        blocks_rdd = block_checkpoints.advance(merged_rdd)
        margins_rdd = blocks_rdd.mapPartitionsWithIndex(
            init_margins, preservesPartitioning=True
        )
        while growth_states := {
            index: fit.growth for index, fit in enumerate(fits) if not fit.is_done
        }:
            shards_rdd = blocks_rdd.union(margin_checkpoints.advance(margins_rdd))
            for index, result in _run_pass(shards_rdd, growth_states, layout):
                fits[index].record(result)
            latest_trees = {
                index: fits[index].trees[-1:]
                for index in growth_states
                if not fits[index].is_done
            }
            if len(latest_trees) < len(growth_states):
                log.info(
                    "%d of %d boosted fits are still improving",
                    len(latest_trees),
                    len(fits),
                )
            margins_rdd = shards_rdd.mapPartitions(
                partial(with_trees, latest_trees), preservesPartitioning=True
            )


def _compute_bin_edges(matrix: Matrix) -> BinEdges:
    return compute_quantile_edges(matrix.fitted, matrix.size)


def compute_quantile_edges(df: DataFrame, size: int) -> BinEdges:
    """Compute fewer than ``MAX_BINS`` ascending quantiles per feature over all ``size`` rows.

    Counts of the rounded values form an exactly mergeable sketch, so the result is independent of partitioning.
    """

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mantissas, exponents = np.frexp(lists_to_matrix(batch["features"]))
            rounded = np.ldexp(
                np.ceil(np.ldexp(mantissas, _SKETCH_DIGITS)), exponents - _SKETCH_DIGITS
            )
            values, counts = zip(
                *(np.unique(feature, return_counts=True) for feature in rounded),
                strict=True,
            )
            feature_ids = np.repeat(
                np.arange(len(rounded)),
                [len(distinct_values) for distinct_values in values],
            )
            yield pa.record_batch(
                {
                    "slot": feature_ids,
                    "value": np.concatenate(values),
                    "n": np.concatenate(counts),
                }
            )

    partial_counts_df = df.select("features").mapInArrow(
        count_values, "slot long, value double, n long"
    )
    sketch_df = partial_counts_df.groupBy("slot", "value").agg(F.sum("n").alias("n"))
    cumulative_df = sketch_df.withColumn(
        "reached", F.sum("n").over(Window.partitionBy("slot").orderBy("value"))
    )
    bucket_exprs = [
        f"ceil(({rank}) * {MAX_BINS - 1} / {size})"
        for rank in ("reached - n", "reached")
    ]
    edges = defaultdict(list)
    for feature_id, value in sorted(
        cumulative_df.filter(" < ".join(bucket_exprs)).select("slot", "value").collect()
    ):
        edges[feature_id].append(value)
    return list(edges.values())


def _partition_blocks(
    matrix: Matrix,
    edges: BinEdges,
    number: int,
    lanes: Collection[int],
    layout: _PartitionLayout,
    seed: int,
) -> RDD[tuple[int, Block]]:
    """Build blocks keyed by partition id. Each holds random rows sorted by id, independent of input partitioning."""
    num_shards = layout.shards
    block_offset = number % layout.lined_up * layout.blocks
    total_blocks = layout.lined_up * layout.blocks
    is_range_partitioned = layout.lined_up > 1

    def bin_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_major_buffer = pa.py_buffer(
                to_bins(lists_to_matrix(batch["features"]), edges).T.tobytes()
            )
            bins = pa.Array.from_buffers(
                pa.binary(len(edges)), len(batch), [None, row_major_buffer]
            )
            yield batch.drop_columns("features").append_column(
                "bins", bins.cast(pa.binary())
            )

    def serialize_block(group: pa.Table) -> pa.Table:
        group = group.sort_by(RESPONSE_ID)
        bins = (
            np.frombuffer(b"".join(group["bins"].to_numpy()), np.uint8)
            .reshape(len(group), -1)
            .T.copy()
        )
        row_attributes = (
            np.uint8(group["class"]),
            np.float32(group["weight"]),
            np.float32(group["lot"]),
        )
        return pa.table(
            {
                "block": [
                    cloudpickle.dumps(
                        Block(
                            (number, group["block"][0].as_py()), bins, *row_attributes
                        )
                    )
                ]
            }
        )

    def assign_partitions(row: Row) -> list[tuple[int, Block]]:
        block = pickle.loads(row.block)
        shard = (
            (block_offset + block.key[1]) * num_shards // total_blocks
            if is_range_partitioned
            else block.key[1] % num_shards
        )
        return [(lane * num_shards + shard, block) for lane in lanes]

    bucketed_df = matrix.fitted.selectExpr(
        *(RESPONSE_ID, "class", "weight", "features"),
        f"shiftrightunsigned({draw(RESPONSE_ID, seed + 1)}, 40) / {1 << 24} AS lot",
        f"{random_bucket(RESPONSE_ID, layout.blocks, seed)} AS block",
    )
    # Bin before the shuffle so that each feature value takes one byte instead of eight.
    binned_df = bucketed_df.mapInArrow(
        bin_features, f"{bucketed_df.drop('features').schema.toDDL()}, bins binary"
    )
    return (
        binned_df.groupBy("block")
        .applyInArrow(serialize_block, "block binary")
        .rdd.flatMap(assign_partitions)
    )


def _run_pass(
    shards_rdd: RDD, growth_states: Mapping[int, Growth], layout: _PartitionLayout
) -> list[tuple[int, Outcome]]:
    """Run one training pass for each active fit."""

    def grow_trees(fit_id: int, sums: Sums) -> Outcome:
        return growth_states[fit_id].grow(sums)

    return aggregate_and_grow(
        shards_rdd,
        partial(measure_all, growth_states),
        add_sums,
        grow_trees,
        len(growth_states),
        layout.shards,
    )


def aggregate_and_grow[S, R](
    shards_rdd: RDD,
    compute_sums: Callable[[Iterable], Mapping[int, S]],
    merge_sums: Callable[[S, S], S],
    grow_trees: Callable[[int, S], R],
    fits: int,
    partials_per_fit: int,
) -> list[tuple[int, R]]:
    """Tree-reduce each fit's sums across shards and apply ``grow_trees``. One partial per fit needs no shuffle."""

    def reduce_partials(partials_rdd: RDD, num_reducers: int) -> RDD:
        keyed_rdd = partials_rdd.map(
            lambda kv: ((kv[0][0], kv[0][1] % num_reducers), kv[1])
        )
        num_partitions = min(fits * num_reducers, shards_rdd.getNumPartitions())
        return keyed_rdd.reduceByKey(
            merge_sums, num_partitions, lambda key: key[0] * num_reducers + key[1]
        )

    sums_rdd = shards_rdd.mapPartitionsWithIndex(
        lambda partition_id, partition: [
            ((fit_id, partition_id), sums)
            for fit_id, sums in compute_sums(partition).items()
        ]
    )
    while partials_per_fit > 1:
        partials_per_fit = math.ceil(partials_per_fit / _HISTOGRAMS_PER_REDUCER)
        sums_rdd = reduce_partials(sums_rdd, partials_per_fit)
    results_rdd = sums_rdd.map(lambda kv: (kv[0][0], grow_trees(kv[0][0], kv[1])))
    results = results_rdd.collect()
    # Clean up eagerly: waiting for GC would let shuffle files from hundreds of passes accumulate on the executors.
    results_rdd.cleanShuffleDependencies()
    return results
