"""Append and upsert Parquet tables with atomic, idempotent batch writes.

Each write attempt uses its own directory and is committed only once a marker or manifest references
it. Interrupted writes are therefore invisible, replayed batches are skipped, and data files are never
modified or deleted while being read. Concurrent writers are not supported.
"""

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from cardworth.operators.ranking import latest_per_key
from cardworth.sources import files

_BUCKET_COLUMN = "key_bucket"


class AppendTable:
    """An append-only table containing the rows of all committed batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def batches(self) -> dict[str, str]:
        """Return the directory of each committed batch, keyed by batch name."""
        markers = files.list_names(self.spark, f"{self.path}/_finished")
        return {
            marker.rpartition(".")[0]: f"{self.path}/{marker}" for marker in markers
        }

    def add(
        self,
        batch_name: str,
        df: DataFrame,
        sidecar_files: dict[str, list[str]] | None = None,
    ) -> str | None:
        """Append a batch with optional sidecar text files. Return its directory, or None if already committed."""
        if _skip_if_committed(df, f"{self.path}/_names/{batch_name}"):
            return None
        attempt_id = f"{batch_name}.{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{attempt_id}")
        for file_name, lines in (sidecar_files or {}).items():
            files.write_lines(
                self.spark, f"{self.path}/{attempt_id}/{file_name}", lines
            )
        files.write_bytes(self.spark, f"{self.path}/_finished/{attempt_id}", b"")
        files.write_bytes(self.spark, f"{self.path}/_names/{batch_name}", b"")
        return f"{self.path}/{attempt_id}"

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.spark.read.schema(self.schema).parquet(*self.batches().values())


def _skip_if_committed(df: DataFrame, marker_path: str) -> bool:
    if is_committed := files.exists(df.sparkSession, marker_path):
        # A replayed micro-batch must still be evaluated, or its streaming state would not be committed.
        df.write.format("noop").mode("append").save()
    return is_committed


# Maps each directory to the row counts of its active buckets.
_BucketCountsByFolder = dict[str, dict[str, int]]


@dataclass
class _Manifest:
    """The directories of an upsert table: the base snapshot, compacted runs of changes, and uncompacted batches."""

    buckets: int
    number: int = 0
    snapshot: _BucketCountsByFolder = field(default_factory=dict)
    runs: _BucketCountsByFolder = field(default_factory=dict)
    fresh: list[str] = field(default_factory=list)


class UpsertTable:
    """A merge-on-read table that keeps the highest version of each key, regardless of batch arrival order.

    Keys are hashed into ``buckets``. A merge writes only the incoming rows, and every ``compact_after`` batches are
    compacted into a run. A snapshot bucket is rewritten only once its changes reach ``fold_share`` of its row
    count, so write volume scales with the changes rather than the table size.

    Stored changes always supersede the snapshot, so a read scans it only once. To maintain this invariant, a merge
    checks versions against the snapshot, unless ``in_order`` guarantees that a key's version never decreases.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        version: Sequence[str],
        compact_after: int = 16,
        buckets: int = 32,
        fold_share: float = 0.25,
        in_order: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key, self.version = list(key), list(version)
        self.compact_after = compact_after
        self.buckets = buckets
        self.fold_share = fold_share
        self.in_order = in_order

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot unless the table already exists. ``df`` must have one row per key."""
        if (manifest := self._manifest()).number == 0:
            manifest.snapshot = self._write_buckets(df)
            self._commit(manifest)

    def has_batch(self, batch_name: str) -> bool:
        """Return whether the named batch has already been merged."""
        return files.exists(self.spark, f"{self.path}/_names/{batch_name}")

    def merge(self, batch_name: str, df: DataFrame) -> None:
        """Upsert a batch: insert new keys and update existing keys for which ``df`` has a higher version."""
        if _skip_if_committed(df, f"{self.path}/_names/{batch_name}"):
            return
        manifest = self._manifest()
        batch_dir = f"changes/{batch_name}.{uuid.uuid4().hex}"
        if manifest.snapshot and not self.in_order:
            df = self._newer_than(self._snapshot(manifest), df)
        df.write.parquet(f"{self.path}/{batch_dir}")
        manifest.fresh.append(batch_dir)
        self._commit(manifest)
        files.write_bytes(self.spark, f"{self.path}/_names/{batch_name}", b"")
        if len(manifest.fresh) >= self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Compact pending batches into a run, then rewrite snapshot buckets whose changes reach ``fold_share``."""
        manifest = self._manifest()
        self._gather(manifest)
        base_counts = _sum_bucket_counts(manifest.snapshot)
        change_counts = _sum_bucket_counts(manifest.runs)
        if to_rewrite := {
            bucket
            for bucket, n in change_counts.items()
            if n >= self.fold_share * base_counts[bucket]
        }:
            rewritten = self._write_buckets(
                self._rows(_filter_manifest(manifest, to_rewrite))
            )
            manifest = _filter_manifest(
                manifest, (base_counts | change_counts).keys() - to_rewrite
            )
            manifest.snapshot |= rewritten
        self._commit(manifest)

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        return self._rows(self._manifest())

    def _rows(self, manifest: _Manifest) -> DataFrame:
        if not manifest.fresh and not manifest.runs:
            return self._snapshot(manifest)
        changes_df = self._changes(manifest, manifest.runs)
        latest_df = latest_per_key(changes_df, self.key, self.version)
        if not manifest.snapshot:
            return latest_df
        return latest_df.unionByName(
            self._snapshot(manifest).join(
                changes_df.select(*self.key), self.key, "left_anti"
            )
        )

    def _snapshot(self, manifest: _Manifest) -> DataFrame:
        return self._scan(
            f"{name}/{_BUCKET_COLUMN}={bucket}"
            for name, counts in manifest.snapshot.items()
            for bucket in counts
        )

    def _changes(self, manifest: _Manifest, runs: _BucketCountsByFolder) -> DataFrame:
        bucket = self._bucket(manifest.buckets)
        run_dfs = (
            self._scan([name]).where(bucket.isin(*map(int, counts)))
            for name, counts in runs.items()
        )
        return reduce(DataFrame.union, run_dfs, self._scan(manifest.fresh))

    def _newer_than(self, snapshot_df: DataFrame, df: DataFrame) -> DataFrame:
        stored_df = snapshot_df.dropna(subset=self.version[:1]).select(
            *self.key, struct(*self.version).alias("_stored")
        )
        is_stale = [
            *(df[name] == stored_df[name] for name in self.key),
            struct(*self.version) <= col("_stored"),
        ]
        # Semi-join first so that Spark can broadcast the keys of a small batch instead of shuffling the snapshot.
        return df.join(
            stored_df.join(df.select(*self.key), self.key, "left_semi"),
            is_stale,
            "left_anti",
        )

    def _gather(self, manifest: _Manifest) -> None:
        """Merge pending batches and older runs of at most equal size into a new run (about log n rewrites per row)."""
        row_count = self._scan(manifest.fresh).count()
        merged_runs = {}
        for name in reversed(list(manifest.runs)):
            if sum(manifest.runs[name].values()) <= row_count:
                merged_runs[name] = manifest.runs.pop(name)
                row_count += sum(merged_runs[name].values())
        if row_count:
            run_dir = f"runs/{uuid.uuid4().hex}"
            compacted_df = latest_per_key(
                self._changes(manifest, merged_runs), self.key, self.version
            )
            compacted_df.write.parquet(f"{self.path}/{run_dir}")
            manifest.runs[run_dir] = self._count_buckets(run_dir, manifest.buckets)
        manifest.fresh = []

    def _write_buckets(self, df: DataFrame) -> _BucketCountsByFolder:
        snapshot_dir = f"snapshots/{uuid.uuid4().hex}"
        num_buckets = self._manifest().buckets
        bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket(num_buckets)).hint(
            "rebalance", _BUCKET_COLUMN
        )
        bucketed_df.write.partitionBy(_BUCKET_COLUMN).parquet(
            f"{self.path}/{snapshot_dir}"
        )
        return {snapshot_dir: self._count_buckets(snapshot_dir, num_buckets)}

    def _count_buckets(self, data_dir: str, num_buckets: int) -> dict[str, int]:
        return dict(
            self._scan([data_dir])
            .groupBy(self._bucket(num_buckets).cast("string"))
            .count()
            .collect()
        )

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.key), lit(num_buckets))

    def _scan(self, data_dirs: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{data_dir}" for data_dir in data_dirs)
        )

    def _manifest_path(self, number: int) -> str:
        return f"{self.path}/_manifests/{number}.json"

    def _manifest(self) -> _Manifest:
        """Load the latest manifest, probing forward from the version hint to avoid listing old manifests."""
        try:
            number = int(files.read_bytes(self.spark, f"{self.path}/_manifests/hint"))
        except (Py4JJavaError, ValueError):
            number = 0
        while files.exists(self.spark, self._manifest_path(number + 1)):
            number += 1
        if not number:
            return _Manifest(self.buckets)
        return _Manifest(
            **json.loads(files.read_bytes(self.spark, self._manifest_path(number)))
        )

    def _commit(self, manifest: _Manifest) -> None:
        manifest.number += 1
        path = self._manifest_path(manifest.number)
        files.write_bytes(
            self.spark, f"{path}.draft", json.dumps(asdict(manifest)).encode()
        )
        files.move(self.spark, f"{path}.draft", path)
        files.write_lines(
            self.spark, f"{self.path}/_manifests/hint", [str(manifest.number)]
        )


def _sum_bucket_counts(counts_by_dir: _BucketCountsByFolder) -> Counter:
    return sum(map(Counter, counts_by_dir.values()), Counter())


def _filter_manifest(manifest: _Manifest, buckets: set[str]) -> _Manifest:
    """Return a copy of the manifest restricted to the given buckets, excluding uncompacted batches."""

    def filter_buckets(counts_by_dir: _BucketCountsByFolder) -> _BucketCountsByFolder:
        filtered = {
            name: {bucket: counts[bucket] for bucket in counts.keys() & buckets}
            for name, counts in counts_by_dir.items()
        }
        return {name: counts for name, counts in filtered.items() if counts}

    return _Manifest(
        manifest.buckets,
        manifest.number,
        filter_buckets(manifest.snapshot),
        filter_buckets(manifest.runs),
    )
