"""Read directories as file streams and start queries with settings tuned for large state."""

import math
import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardworth.schema import TABLE_SCHEMAS
from cardworth.sources import files
from cardworth.sources.batch_tables import AppendTable
from cardworth.sources.tables import read_table, table_path

_BYTES_PER_STATE_PARTITION = 2**19
_COPIED_FILES_MANIFEST = "_copied_files.txt"
_SCHEME_PATTERN = r"^[^/]*/+"
_query_start_lock = threading.Lock()

# There is no watermark, so state is never evicted. RocksDB keeps it on disk and uploads only changelogs.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Output location, trigger and state partitioning of a streaming query.

    Without an ``interval``, such as ``"1 minute"``, the query stops after processing all available data. The number
    of ``state_partitions`` is fixed at the first start, and defaults to the session's shuffle partitions.
    """

    output: str
    interval: str | None = None
    state_partitions: int | None = None

    @property
    def table(self) -> str:
        """The path of the output table."""
        return f"{self.output}/table"


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory, using the declared schema of the named table."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, config: StreamConfig
) -> StreamingQuery:
    """Start a query, or restart it from its checkpoint."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    # A query copies the session configuration when it starts, so the overrides are only needed until then.
    with _query_start_lock:
        settings = {
            key: value
            for key, value in _STATE_STORE_DEFAULTS.items()
            if spark.conf.get(key, None) is None
        }
        if config.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(config.state_partitions)
        with _override_session_conf(spark, settings):
            return (
                writer.option("checkpointLocation", f"{config.output}/checkpoint")
                .trigger(**trigger)
                .start()
            )


def create_backfill_stream(
    spark: SparkSession, data_dir: str, name: str, output: str, num_batches: int = 3
) -> tuple[DataFrame, StreamConfig]:
    """Return a multi-batch stream over a stored table, including files added later, and its configuration.

    The table is always streamed in place. However, a file stream cannot split a file, so if the first start finds
    fewer files than batches, their rows are read unchanged from smaller copies under ``output``. The copied files are
    listed in a manifest, and both sources stay fixed for the life of the checkpoint, even as the table grows.
    """
    source_path = table_path(data_dir, name)
    source_df = read_table(spark, data_dir, name)
    num_partitions = max(
        2,
        math.ceil(
            files.get_total_bytes(spark, source_path) / _BYTES_PER_STATE_PARTITION
        ),
    )
    num_partitions = min(
        num_partitions, max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2)
    )
    input_files = source_df.inputFiles()
    staging_table = AppendTable(spark, f"{output}/input", source_df.schema)
    if name not in staging_table.batches():
        needs_split = len(input_files) < num_batches
        staged_df = (
            source_df.repartition(num_batches * num_partitions)
            if needs_split
            else source_df.limit(0)
        )
        staging_table.add(
            name,
            staged_df,
            {
                _COPIED_FILES_MANIFEST: [
                    re.sub(_SCHEME_PATTERN, "", path)
                    for path in input_files
                    if needs_split
                ]
            },
        )
    staging_dir = staging_table.batches()[name]
    copied_files = (
        files.read_bytes(spark, f"{staging_dir}/{_COPIED_FILES_MANIFEST}")
        .decode()
        .splitlines()
    )

    if files.is_file(spark, source_path):
        # Spark can only stream a single file through a glob pattern.
        source_path = table_path(data_dir, f"{{{name}}}")
    stream = read_stream(
        spark, source_path, name, max(len(input_files) // num_batches, 1)
    )
    if copied_files:
        uncopied_stream = stream.where(
            ~regexp_replace("_metadata.file_path", _SCHEME_PATTERN, "").isin(
                copied_files
            )
        )
        stream = read_stream(spark, staging_dir, name, num_partitions).union(
            uncopied_stream.select(*source_df.columns)
        )
    return stream, StreamConfig(output, state_partitions=num_partitions)


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
