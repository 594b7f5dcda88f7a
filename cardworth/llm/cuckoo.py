"""Sharded cuckoo filters (Fan et al., 2014) over a set of hashes, stored as one table row per shard."""

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cardworth.llm.batches import whole
from cardworth.llm.frames import map_batches
from cardworth.operators import joins
from cardworth.tasks import ship_package

FILTERS = "shard int, slots binary"

_SLOTS = 4
_MAX_KICKS = 500
_SPREAD = 0x5BD1E995

IntOrArray = int | np.ndarray


class CuckooFilter:
    """An approximate set of 64-bit hashes that supports deletion, with a false positive rate of at most ~1 in 8,000.

    Each hash is stored as a 16-bit fingerprint in one of two candidate buckets. Zero denotes an empty slot.
    """

    def __init__(self, slots: bytes):
        self.slots = array("H", slots)
        self.last_bucket = len(self.slots) // _SLOTS - 1

    @classmethod
    def holding(cls, hashes: list[int]) -> "CuckooFilter":
        """Build a filter from the given hashes, with capacity for about twice as many."""
        n_buckets = 1 << (len(hashes) // 2).bit_length()
        while not all(
            map((cuckoo_filter := cls(bytes(2 * _SLOTS * n_buckets))).add, hashes)
        ):
            n_buckets *= 2
        return cuckoo_filter

    def _locate(self, hashes: IntOrArray) -> tuple[IntOrArray, IntOrArray, IntOrArray]:
        """Return the fingerprint and both candidate buckets for a hash or an array of hashes."""
        fingerprint = (hashes >> 32) % 0xFFFF + 1
        bucket = hashes & self.last_bucket
        return fingerprint, bucket, self._other_bucket(bucket, fingerprint)

    def _other_bucket(self, bucket: IntOrArray, fingerprint: IntOrArray) -> IntOrArray:
        return bucket ^ (fingerprint * _SPREAD & self.last_bucket)

    def _replace(self, old: int, new: int, buckets: Iterable[int]) -> bool:
        for bucket in buckets:
            for slot in range(bucket * _SLOTS, (bucket + 1) * _SLOTS):
                if self.slots[slot] == old:
                    self.slots[slot] = new
                    return True
        return False

    def add(self, value: int) -> bool:
        """Insert a hash. Return False if the filter is full; it has then lost a fingerprint and must be rebuilt."""
        fingerprint, bucket, alt_bucket = self._locate(value)
        if self._replace(0, fingerprint, (bucket, alt_bucket)):
            return True
        for kick in range(_MAX_KICKS):
            slot = bucket * _SLOTS + (fingerprint + kick) % _SLOTS
            fingerprint, self.slots[slot] = self.slots[slot], fingerprint
            bucket = self._other_bucket(bucket, fingerprint)
            if self._replace(0, fingerprint, (bucket,)):
                return True
        return False

    def remove(self, value: int) -> bool:
        """Remove a previously inserted hash. Removing any other hash could delete a member's fingerprint."""
        fingerprint, *buckets = self._locate(value)
        return self._replace(fingerprint, 0, buckets)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership: False means definitely absent, True means possibly present."""
        fingerprints, buckets, alt_buckets = self._locate(hashes)
        table = np.frombuffer(self.slots, np.uint16).reshape(-1, _SLOTS)
        return (
            (table[buckets] == fingerprints[:, None])
            | (table[alt_buckets] == fingerprints[:, None])
        ).any(axis=1)


def shard_and_hash(value: str, n_shards: int) -> list[Column]:
    """Return the ``shard`` and ``hash`` columns used to look up the ``value`` column in the filters."""
    shard = pmod(xxhash64(lit("shard"), value), lit(n_shards)).cast("int")
    return [shard.alias("shard"), xxhash64(value).alias("hash")]


def update_filters(filters_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply (``shard``, ``hash``, ``change``) rows to a filter table: 1 inserts, -1 deletes and 0 is unchanged.

    Unchanged members are only used when a filter is new or overflows and has to be built from scratch.
    """

    def update_shard(
        key: tuple[pa.Scalar], existing: pa.Table, rows: pa.Table
    ) -> pa.Table:
        hashes = rows["hash"].to_numpy()
        changes = rows["change"].to_numpy()
        shard_filter = (
            CuckooFilter(existing["slots"][0].as_py()) if len(existing) else None
        )
        is_valid = shard_filter and all(
            map(shard_filter.remove, hashes[changes < 0].tolist())
        )
        if not (
            is_valid
            and all(map(shard_filter.add, sorted(hashes[changes > 0].tolist())))
        ):
            shard_filter = CuckooFilter.holding(sorted(hashes[changes >= 0].tolist()))
        return pa.table(
            {
                "shard": pa.array([key[0].as_py()], pa.int32()),
                "slots": [shard_filter.slots.tobytes()],
            }
        )

    ship_package(filters_df.sparkSession)
    return (
        filters_df.groupBy("shard")
        .cogroup(changes_df.groupBy("shard"))
        .applyInArrow(update_shard, FILTERS)
    )


def screen(rows: DataFrame, filters_df: DataFrame, salt_cols: list[str]) -> DataFrame:
    """Return the rows whose ``shard`` and ``hash`` may be present in the filters.

    The filters are broadcast if their total size is within the broadcast limit. Otherwise rows are co-partitioned
    with their shard's filter, salted on ``salt_cols`` so that a hot key is spread across tasks.
    """
    if (
        filters_df.agg(F.sum(octet_length("slots"))).first()[0] or 0
    ) <= joins.MAX_BROADCAST_BYTES:
        by_shard = {
            row["shard"]: CuckooFilter(row["slots"])
            for row in filters_df.toArrow().to_pylist()
        }
        probed_df = map_batches(
            rows,
            struct("shard", "hash"),
            "passed boolean",
            _probe,
            by_shard,
            split=whole,
        )
        return probed_df.where("passed").drop("passed")
    ship_package(rows.sparkSession)
    n_salts = max(16, rows.sparkSession.sparkContext.defaultParallelism // 4)
    salted_df = rows.withColumn(
        "salt", pmod(xxhash64(*salt_cols), lit(n_salts)).cast("int")
    )
    replicated_df = filters_df.withColumn(
        "salt", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    partitioned_df = salted_df.unionByName(
        replicated_df, allowMissingColumns=True
    ).repartition("shard", "salt")
    sorted_df = partitioned_df.sortWithinPartitions("shard", isnull("slots")).drop(
        "salt"
    )
    return sorted_df.mapInArrow(_probe_sorted_batches, sorted_df.drop("slots").schema)


def _probe(
    by_shard: dict[int, CuckooFilter], rows: pa.StructArray
) -> tuple[np.ndarray]:
    shards = rows.field("shard").to_numpy()
    hashes = rows.field("hash").to_numpy()
    passed = np.zeros(len(rows), bool)
    for shard in by_shard.keys() & set(np.unique(shards).tolist()):
        passed[shards == shard] = by_shard[shard].may_hold(hashes[shards == shard])
    return (passed,)


def _probe_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that pass their shard's filter. Input must be sorted by shard, with each filter row first."""
    by_shard: dict[int, CuckooFilter] = {}
    for batch in batches:
        first_shard = batch["shard"][0].as_py()
        filter_rows = (
            batch.filter(batch["slots"].is_valid())
            .select(["shard", "slots"])
            .to_pylist()
        )
        by_shard = {
            shard: shard_filter
            for shard, shard_filter in by_shard.items()
            if shard == first_shard
        }
        by_shard |= {row["shard"]: CuckooFilter(row["slots"]) for row in filter_rows}
        rows = batch.filter(batch["slots"].is_null()).drop_columns("slots")
        yield rows.filter(_probe(by_shard, rows.to_struct_array())[0])
