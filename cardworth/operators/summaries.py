"""Tree aggregation for summaries that are hard to represent in SQL: matrices, histograms and network weights."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BinaryType, LongType, StructType

from cardworth.runtime import checkpoint
from cardworth.tasks import settle_worker, ship_package

# Maximum number of partial summaries combined per key in one step, regardless of the task count.
FAN_IN = 32

# Collect unmerged partial summaries to the driver only if their worst-case total size is within this limit.
MAX_FETCH_BYTES = 128 * 2**20

# Iterative jobs use tighter limits because the collected volume accumulates across iterations.
_LOOP_FETCH_PARTS = 4
_LOOP_FETCH_BYTES = 8 * 2**20

# Target input size per task in the final merge level.
_MERGE_BYTES = 16 * 2**20

Summary = TypeVar("Summary")

_PARTIALS = (
    StructType()
    .add("key", LongType())
    .add("source", LongType())
    .add("summary", BinaryType())
)


def _identity_finalizer(key: int, summary: Summary) -> Summary:
    return summary


def summarise(
    df: DataFrame,
    summarise_partition: Callable[
        [Iterator[pa.RecordBatch]], Iterable[tuple[int, Summary]]
    ],
    combine: Callable[[Iterator[Summary]], Summary],
    max_bytes: int,
    finish: Callable[[int, Summary], Any] = _identity_finalizer,
    partitions: int | None = None,
    in_loop: bool = False,
) -> dict[int, Any]:
    """Aggregate a DataFrame into one finalized summary per key, for a fixed set of keys.

    Each partition must yield at most one summary per key and at most ``max_bytes`` in total. Partial
    summaries are tree-reduced in partition order, so floating-point results are reproducible. Pass
    the number of ``partitions`` if it is known, and set ``in_loop`` when calling from an iterative job.
    """
    ship_package(df.sparkSession)
    parallelism = df.sparkSession.sparkContext.defaultParallelism

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        source = TaskContext.get().partitionId()
        return (
            _serialize_summary(key, source, summary)
            for key, summary in summarise_partition(batches)
        )

    partials_df = df.mapInArrow(compute_partials, _PARTIALS)
    num_sources = partitions or partials_df.rdd.getNumPartitions()
    exceeds_loop_limit = in_loop and (
        num_sources > _LOOP_FETCH_PARTS or num_sources * max_bytes > _LOOP_FETCH_BYTES
    )
    if (
        num_sources <= FAN_IN
        and num_sources * max_bytes <= MAX_FETCH_BYTES
        and not exceeds_loop_limit
    ):
        rows = sorted(partials_df.collect(), key=itemgetter("key", "source"))
        return {
            key: finish(key, combine(_deserialize_summaries(group)))
            for key, group in groupby(rows, itemgetter("key"))
        }
    if not partitions:
        # getNumPartitions() already ran the shuffles of ``df``. Only this exact plan can reuse their output.
        partials_df = checkpoint(partials_df)
    while num_sources > FAN_IN:
        num_sources = math.ceil(num_sources / FAN_IN)
        partials_df = _merge_adjacent_partials(
            partials_df, max(num_sources, parallelism), combine, _identity_finalizer
        )
    num_tasks = min(
        parallelism, num_sources**2, 1 + num_sources * max_bytes // _MERGE_BYTES
    )
    result_df = _merge_adjacent_partials(partials_df, num_tasks, combine, finish)
    return {
        row["key"]: pickle.loads(row["summary"])
        for row in result_df.toArrow().to_pylist()
    }


def _merge_adjacent_partials(
    partials_df: DataFrame, num_tasks: int, combine: Callable, finish: Callable
) -> DataFrame:
    """Run one level of the tree aggregation, merging every ``FAN_IN`` consecutive sources per key."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        rows = (row for batch in batches for row in batch.to_pylist())
        for (key, branch), group in groupby(rows, itemgetter("key", "branch")):
            yield _serialize_summary(
                key, branch, finish(key, combine(_deserialize_summaries(group)))
            )

    branched_df = partials_df.withColumn("branch", expr(f"source div {FAN_IN}"))
    shuffled_df = branched_df.repartition(
        num_tasks, "key", "branch"
    ).sortWithinPartitions("key", "source")
    return shuffled_df.mapInArrow(merge_partition, _PARTIALS)


def _serialize_summary(key: int, source: int, summary: Any) -> pa.RecordBatch:
    return pa.record_batch(
        {"key": [int(key)], "source": [source], "summary": [pickle.dumps(summary)]}
    )


def _deserialize_summaries(rows: Iterable[dict]) -> Iterator[Any]:
    return (pickle.loads(row["summary"]) for row in rows)
