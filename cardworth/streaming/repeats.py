"""Deduplicate streaming rows that were delivered more than once."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key, no matter how far apart its duplicates arrive."""
    return deduplicate_within_batches(stream, key_cols).dropDuplicates(list(key_cols))


def deduplicate_within_batches(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key in each Arrow batch, without state or shuffle.

    Spark's streaming deduplication has no map-side step before its shuffle, so a heavily
    duplicated row would otherwise skew a single task.
    """
    columns = list(key_cols)

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(columns)).append_column(
                "position", pa.array(np.arange(len(batch)))
            )
            first_positions = indexed_keys.group_by(
                columns, use_threads=False
            ).aggregate([("position", "min")])
            yield batch.take(first_positions["position_min"].to_numpy())

    return stream.mapInArrow(keep_first_per_key, stream.schema)
