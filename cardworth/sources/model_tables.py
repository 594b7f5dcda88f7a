"""Versioned model storage as small Parquet tables.

Each save writes a new directory under ``versions`` and is committed by an empty marker in ``_saved`` whose name
records that directory and the model type. A save therefore replaces the previous version atomically. A directory
without markers, such as one containing pretrained tables, is read directly.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from cardworth.runtime import arrow_schema, collect_bounded
from cardworth.schema import TABLE_SCHEMAS
from cardworth.sources import files
from cardworth.sources.tables import read_table, table_path

# Saved models are broadcast, so each model table must stay within these limits.
MAX_MODEL_BYTES = 512 * 2**20
MAX_MODEL_ROWS = 4_000_000


class ModelVersion(NamedTuple):
    """The directory of a saved model version, and its model type if recorded by a commit marker."""

    folder: str
    kind: str | None


@contextmanager
def new_version(spark: SparkSession, folder: str, kind: str) -> Iterator[str]:
    """Yield a new version directory and commit it as the current version if the block succeeds."""
    markers = files.list_names(spark, f"{folder}/_saved")
    version_id = f"{int(markers[-1].partition('-')[0]) + 1 if markers else 1:08d}-{uuid.uuid4().hex[:8]}"
    yield f"{folder}/versions/{version_id}"
    files.write_bytes(spark, f"{folder}/_saved/{version_id}.{kind}", b"")


def get_current_version(spark: SparkSession, folder: str) -> ModelVersion:
    """Return the latest committed version. Tables read through its directory form a consistent snapshot."""
    if not (markers := files.list_names(spark, f"{folder}/_saved")):
        return ModelVersion(folder, None)
    version_id, _, kind = markers[-1].partition(".")
    return ModelVersion(f"{folder}/versions/{version_id}", kind)


def has_model_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the current model version contains the named optional table."""
    return files.exists(
        spark, table_path(_resolve_table_version(spark, folder, name), name)
    )


def load_model_table(
    spark: SparkSession, folder: str, name: str, *columns: str
) -> pa.Table:
    """Load a table from the current model version, optionally selecting columns, and enforce the size limits."""
    version_dir = _resolve_table_version(spark, folder, name)
    path = table_path(version_dir, name)
    files.require_exists(spark, path, f"{name} table")
    if files.get_total_bytes(spark, path) > MAX_MODEL_BYTES:
        raise ValueError(
            f"{path} is too large to broadcast: over {MAX_MODEL_BYTES:,} bytes."
        )
    df = read_table(spark, version_dir, name).select(*(columns or ["*"]))
    return collect_bounded(df, MAX_MODEL_ROWS, f"rows in {path}")


def save_model_table(
    spark: SparkSession, folder: str, name: str, table: pa.Table
) -> None:
    """Write a model table as a single Parquet file."""
    schema = arrow_schema(TABLE_SCHEMAS[name])
    buffer = pa.BufferOutputStream()
    pq.write_table(table.select(schema.names).cast(schema), buffer, compression="zstd")
    files.write_bytes(spark, table_path(folder, name), buffer.getvalue().to_pybytes())


def reuse_model_table(
    spark: SparkSession, version: str, name: str, earlier_version: str
) -> None:
    """Write a pointer from a new version to an unchanged table in an earlier version of the same model."""
    source_dir = _resolve_table_version(spark, earlier_version, name)
    files.write_bytes(
        spark, f"{version}/{name}.from", files.basename(spark, source_dir).encode()
    )


def _resolve_table_version(spark: SparkSession, folder: str, name: str) -> str:
    version_dir = get_current_version(spark, folder).folder
    if files.exists(spark, f"{version_dir}/{name}.from"):
        return files.sibling_path(
            spark,
            version_dir,
            files.read_bytes(spark, f"{version_dir}/{name}.from").decode(),
        )
    return version_dir
