"""Read and write Parquet and JSON tables."""

import re
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from cardworth.runtime import configured
from cardworth.schema import GOLD_COLUMNS, RAW_RECORD_SCHEMA, TABLE_SCHEMAS, to_ddl
from cardworth.sources import files
from cardworth.sources.json_files import JsonFiles

_COPIES_PER_BATCH = 100_000

# Parquet options for vectors. Zstandard compresses nearby duplicates to a few bytes; dictionary encoding hinders that.
VECTOR_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}

# A task that writes fewer files than this uses concurrent writers instead of first sorting its rows by output file.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def table_path(folder: str, name: str) -> str:
    """Return the path of a named table in a data or model directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a named table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def write_table(
    df: DataFrame, path: str, *partition_by: str, **options: str
) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return a DataFrame that reads it back.

    The previous version stays readable until the new one is complete, and is then archived in the sibling
    directory ``_replaced``. Raises ``FileExistsError`` if the path contains anything other than such a table.
    """
    spark = df.sparkSession
    writer = df.write.options(**options).partitionBy(*partition_by)
    with configured(spark, UNSORTED_WRITES if partition_by else {}):
        if check_table_exists(spark, path, *partition_by):
            staging_path = _timestamped_sibling_path(spark, path, "_staged")
            writer.parquet(staging_path)
            archive_table(spark, path)
            files.move(spark, staging_path, path)
        else:
            writer.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def check_table_exists(spark: SparkSession, path: str, *partition_by: str) -> bool:
    """Return whether a table with this partitioning exists at ``path``; raise ``FileExistsError`` for other content."""
    entries = files.list_names(spark, path)
    allowed_prefixes = ("part-", "_", ".", *(f"{column}=" for column in partition_by))
    if unexpected_entries := [
        name for name in entries if not name.startswith(allowed_prefixes)
    ]:
        raise FileExistsError(
            f"{path} is not an earlier version of this table: it holds {unexpected_entries[0]}"
        )
    return bool(entries)


def archive_table(spark: SparkSession, path: str) -> None:
    """Move a table into the sibling directory ``_replaced``, freeing its path."""
    files.move(spark, path, _timestamped_sibling_path(spark, path, "_replaced"))


def _timestamped_sibling_path(spark: SparkSession, path: str, folder: str) -> str:
    return files.sibling_path(
        spark,
        path,
        f"{folder}/{files.basename(spark, path)}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}",
    )


def write_json_table(df: DataFrame, path: str) -> None:
    """Write a new JSON Lines table. Nulls are written explicitly so that all-null columns are preserved."""
    df.write.json(path, ignoreNullFields=False)


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read raw card records from Parquet, JSON arrays or JSON Lines.

    A record without a numeric ``card_id`` is keyed by a hash of its ``id``, falling back to a surrogate key from
    ``with_unique_key``. Values of the wrong type become null, but a malformed file fails the read.
    """
    files.require_exists(spark, path, "catalogue")
    if is_parquet(path):
        return with_unique_key(spark.read.parquet(path))
    records = JsonFiles.at(spark, path).read(f"id string, {RAW_RECORD_SCHEMA}")
    id_hash = when(col("id").isNotNull(), xxhash64("id"))
    records = records.withColumn("card_id", coalesce("card_id", id_hash)).drop("id")
    missing_key_df = records.where("card_id is null").drop("card_id")
    return records.where("card_id is not null").unionByName(
        with_unique_key(missing_key_df)
    )


def load_gold(spark: SparkSession, path: str, key: str = "card_id") -> DataFrame:
    """Load a gold table from Parquet if the path ends in ``.parquet``, otherwise from JSON.

    For JSON, gold columns use their declared types rather than inferred ones, so both formats load
    consistently. The default key is generated if missing; any other ``key`` must already exist.
    """
    files.require_exists(spark, path, "gold table")
    gold_df = (
        spark.read.parquet(path)
        if is_parquet(path)
        else _read_json_gold(JsonFiles.at(spark, path))
    )
    return with_unique_key(gold_df) if key == "card_id" else gold_df


def _read_json_gold(source: JsonFiles) -> DataFrame:
    inferred_types = source.inferred_types() or GOLD_COLUMNS
    declared_types = {
        name: data_type
        for name, data_type in GOLD_COLUMNS.items()
        if name in inferred_types
    }
    extra_types = {
        name: data_type
        for name, data_type in inferred_types.items()
        if name not in declared_types
    }
    return source.read(to_ddl(declared_types | extra_types))


def is_parquet(path: str) -> bool:
    """Return whether a path refers to a Parquet table or one of its partitions."""
    return re.search(r"\.parquet(/[^/=]+=[^/]*)*/*$", path) is not None


def with_unique_key(df: DataFrame) -> DataFrame:
    """Add a surrogate ``card_id`` if there is none, by hashing each row with its index among its duplicates.

    Duplicates are counted and then re-expanded in batches, so a very frequent row cannot skew a single task.
    """
    if "card_id" in df.columns:
        return df
    row_counts = df.select(struct("*").alias("row")).groupBy("row").count()
    batch_offsets = sequence(lit(0), col("count") - 1, lit(_COPIES_PER_BATCH))
    batches = row_counts.withColumn("first", explode(batch_offsets)).repartition(
        "row", "first"
    )
    duplicate_indices = sequence(
        "first", least(col("first") + _COPIES_PER_BATCH, col("count")) - 1
    )
    exploded_df = batches.select("row", explode(duplicate_indices).alias("number"))
    return exploded_df.select(
        xxhash64(to_json("row"), "number").alias("card_id"), "row.*"
    )
