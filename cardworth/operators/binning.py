"""Bin training rows into a compact format for the repeated passes of tree training.

Rows with the same bin for every feature form a *bin group*, which no tree can split. Sorting co-locates
them, so most of the work is done once per group instead of once per row. The savings grow with table size.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from cardworth.models.spec import FeatureSpec
from cardworth.operators.features import filter_split
from cardworth.operators.ranking import magnitude_bucket, with_cumulative_count
from cardworth.runtime import checkpoint, run_concurrently
from cardworth.tasks import ship_package

MAX_BINS = 512

# Bin and feature indices are each stored in two bytes.
_MAX_NUMBER = 2**16 - 1

# A task holds its rows in memory, at about 60 bytes each.
MIN_TASK_ROWS = 8_192
MAX_TASK_ROWS = 2_000_000

# Bin group counts are skewed across equal-sized sorted ranges, so each task gets up to this many non-adjacent ranges.
_RANGES_PER_TASK = 4


class Block(NamedTuple):
    """One partition's rows. ``bins`` and ``fitted`` are per bin group; ``kinds`` (group index) and the rest are per row."""

    bins: np.ndarray
    fitted: np.ndarray
    kinds: np.ndarray
    hashes: np.ndarray
    labels: np.ndarray

    @classmethod
    def joined(cls, blocks: Iterable[Self]) -> Self:
        """Concatenate blocks, offsetting their group indices."""
        bins, fitted, group_indices, hashes, labels = zip(*blocks, strict=True)
        group_offsets = accumulate(map(len, fitted[:-1]), initial=0)
        group_indices = [
            indices + offset
            for indices, offset in zip(group_indices, group_offsets, strict=True)
        ]
        return cls(*map(np.hstack, (bins, fitted, group_indices, hashes, labels)))


@dataclass(frozen=True)
class BinnedRows:
    """Checkpointed blocks and their bin edges. A value is in bin ``b`` or lower if it is at most ``cuts[slot][b]``."""

    blocks: DataFrame
    partitions: int
    cuts: tuple[np.ndarray, ...]
    count: int
    mean_label: float
    label_range: tuple[float, float]

    def derive(self, func: Callable[[Block], Iterable[tuple[int, Any]]]) -> DataFrame:
        """Flat-map ``func`` over the blocks and serialize its (part id, object) pairs, preserving partitioning."""
        return _serialize_partitions(
            self.blocks,
            lambda batches: (
                part for block in deserialize_parts(batches) for part in func(block)
            ),
        )

    def updated(self, transform: Callable[[Block], Block]) -> Self:
        """Apply ``transform`` to every block and return a newly checkpointed copy."""
        return replace(
            self, blocks=checkpoint(self.derive(lambda block: [(0, transform(block))]))
        )


def bin_rows(
    df: DataFrame, spec: FeatureSpec, max_bins: int = MAX_BINS
) -> BinnedRows | None:
    """Bin the train split and initialise fitted values to the mean label. Return None if the split is empty.

    Features with at most ``max_bins`` distinct values get one bin per value. Others use equal-frequency bins.
    """
    spark, feature_names = df.sparkSession, spec.names
    if not 2 <= max_bins <= _MAX_NUMBER or len(feature_names) > _MAX_NUMBER:
        raise ValueError(
            f"Trees need at least 2 bins, and take at most {_MAX_NUMBER:,} bins and features."
        )
    ship_package(spark)
    df = checkpoint(
        filter_split(df, "train").select(
            *feature_names, xxhash64("card_id").alias("hash"), "label"
        )
    )
    # Average as a decimal so that the result does not depend on row order.
    mean_expr = avg(col("label").cast("decimal(18, 9)")).cast("double")
    (row_count, mean_label, *label_range), bin_edges = run_concurrently(
        spark,
        df.agg(F.count("*"), mean_expr, F.min("label"), F.max("label")).first,
        lambda: _compute_bin_edges(df, spec, max_bins),
    )
    if not row_count:
        return None

    def to_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            bins = np.array(
                [
                    np.searchsorted(bin_edges[name], table[name].to_numpy()).astype(
                        np.uint16
                    )
                    for name in feature_names
                ]
            )
            is_group_start = np.append(True, np.diff(bins).any(axis=0))
            fitted = np.full(is_group_start.sum(), mean_label)
            hashes = table["hash"].to_numpy().view(np.uint64)
            labels = table["label"].to_numpy()
            yield 0, Block(
                bins.compress(is_group_start, axis=1),
                fitted,
                is_group_start.cumsum() - 1,
                hashes,
                labels,
            )

    # Use the hash as the last sort key so that range partitioning can split a skewed bin group.
    sort_cols = [*sorted(feature_names, key=lambda name: len(bin_edges[name])), "hash"]
    partitions = _choose_partition_count(
        row_count, spark.sparkContext.defaultParallelism
    )
    num_ranges = partitions * min(
        _RANGES_PER_TASK, math.ceil(row_count / (partitions * 8 * MIN_TASK_ROWS))
    )
    blocks = _serialize_partitions(
        df.repartitionByRange(num_ranges, *sort_cols).sortWithinPartitions(
            *sort_cols[:-1]
        ),
        to_block,
    )
    if num_ranges > partitions:
        blocks = _rebalance_blocks(blocks, partitions)
    return BinnedRows(
        checkpoint(blocks),
        partitions,
        tuple(bin_edges.values()),
        row_count,
        mean_label,
        tuple(label_range),
    )


def _rebalance_blocks(blocks: DataFrame, partitions: int) -> DataFrame:
    """Distribute blocks round-robin across fewer partitions and concatenate them within each partition."""

    def concat_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
        if partition_blocks := list(deserialize_parts(batches)):
            yield 0, Block.joined(partition_blocks)

    assigned_df = blocks.withColumn("task", spark_partition_id() % partitions)
    return _serialize_partitions(
        assigned_df.repartitionById(partitions, col("task")), concat_blocks
    )


def _compute_bin_edges(
    df: DataFrame, spec: FeatureSpec, max_bins: int
) -> dict[str, np.ndarray]:
    """Compute each feature's bin edges as the midpoints between adjacent bins, using exact quantiles."""
    values_df = df.select(posexplode(spec.vector()).alias("slot", "value")).groupBy(
        "slot", "value"
    )
    values_df = checkpoint(values_df.agg(F.count("*").alias("weight")))
    high_cardinality_slots = [
        slot
        for slot, num_distinct in values_df.groupBy("slot").count().collect()
        if num_distinct > max_bins
    ]
    bounds_df = values_df.where(~col("slot").isin(high_cardinality_slots)).select(
        "slot", "value", "value"
    )
    if high_cardinality_slots:
        bucketed_df = values_df.where(
            col("slot").isin(high_cardinality_slots)
        ).withColumn("slice", magnitude_bucket("value"))
        mid_quantile = (col("rows_before") + col("weight") / 2) / col("total_rows")
        quantile_bins = with_cumulative_count(bucketed_df, ["slot"], ["value"]).groupBy(
            "slot", floor(mid_quantile * max_bins)
        )
        quantile_bins = quantile_bins.agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        )
        bounds_df = bounds_df.union(quantile_bins.select("slot", "low", "high"))
    slots, lows, highs = np.array(sorted(bounds_df.collect()), float).reshape(-1, 3).T
    return {
        name: highs[slots == i][:-1] / 2 + lows[slots == i][1:] / 2
        for i, name in enumerate(spec.names)
    }


def deserialize_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    """Unpickle the objects in one partition, in order."""
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["content"]
    )


def _serialize_partitions(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[int, Any]]]
) -> DataFrame:
    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"part": [part_id], "content": [pickle.dumps(part)]})
            for part_id, part in func(batches)
        )

    return df.mapInArrow(serialize, "part bigint, content binary")


def _choose_partition_count(row_count: int, num_cores: int) -> int:
    """Aim for one partition per core if the rows fit in memory, since each task sends histograms and metrics every pass."""
    return max(
        2,
        min(num_cores, row_count // MIN_TASK_ROWS),
        math.ceil(row_count / MAX_TASK_ROWS),
    )
