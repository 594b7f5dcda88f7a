"""Ingestion of catalogue downloads, each expected to contain one JSON array of card records.

A downloads table has the columns ``file_id``, ``bulk_type``, ``landed_at`` and ``body``. Ingestion
is all-or-nothing per file, so a truncated download never produces a partial catalogue.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_extract,
    struct,
    transform,
    when,
    xxhash64,
)

from cardworth.operators.joins import Lookup
from cardworth.runtime import collect_bounded, repartition_small_scan
from cardworth.schema import RAW_RECORD_SCHEMA, TABLE_SCHEMAS
from cardworth.sources import files
from cardworth.sources.json_files import (
    StrictJsonParser,
    to_string_schema,
    file_id,
    parse_array_lines,
    cast_fields,
)
from cardworth.sources.tables import is_parquet, write_table

log = logging.getLogger(__name__)

OK = "ok"

# Larger files are parsed line by line in parallel, falling back to a whole-file read. Both yield the same records.
SPLIT_FROM_BYTES = 4 * 2**20
# Maximum size of a single string value in Spark.
MAX_BODY_BYTES = 2**31 - 2**10
MAX_UNSPLIT_FILES = 1_000_000

_JSON_FILES = {"pathGlobFilter": "*.json", "recursiveFileLookup": True}


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Read downloads from a Parquet landing table or from JSON files.

    Files are named ``<bulk_type>.json`` or ``<bulk_type>-<anything>.json``. Their ``landed_at`` is the
    modification time, and their ``file_id`` is a hash of the path.
    """
    files.require_exists(spark, path, "downloads")
    if is_parquet(path):
        return spark.read.schema(TABLE_SCHEMAS["bulk_files"]).parquet(path)
    return _scan_landed_files(spark, path, lit(True))


def _scan_landed_files(spark: SparkSession, path: str, wanted: Column) -> DataFrame:
    files_df = spark.read.load(path, "binaryFile", **_JSON_FILES).where(wanted)
    return files_df.select(
        file_id().alias("file_id"),
        regexp_extract("path", r"/([^/.-]*)[^/]*$", 1).alias("bulk_type"),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        col("content").cast("string").alias("body"),
    )


def parse_downloads(
    downloads_df: DataFrame, record: str = RAW_RECORD_SCHEMA
) -> DataFrame:
    """Parse each file, adding its ``status`` and, when that is ``ok``, its typed ``records``.

    Any well-formed array is ``ok``; values that cannot be cast to their field's type become null. Other statuses
    are ``blank``, ``not_array`` (valid JSON of another type, such as an error object) and ``malformed``.
    Each more lenient fallback parser runs only on files that failed the previous one.
    """
    body = col("body")
    parsed = col("parsed")
    is_unparsed = col("records").isNull()

    def cast_elements(elements: Column) -> Column:
        raw_records = transform(
            elements, lambda element: from_json(element, to_string_schema(record))
        )
        return transform(
            raw_records, lambda fields: struct(*cast_fields(fields, record))
        )

    status = (
        when(~is_unparsed, OK)
        .when(body.isNull() | body.rlike(r"\A[ \t\r\n]*\z"), "blank")
        .when(StrictJsonParser.is_intact(parsed), "not_array")
        .otherwise("malformed")
    )
    return (
        downloads_df.withColumn(
            "parsed",
            StrictJsonParser(f"array<struct<{record}>>", '[{"name":"?"}]').parse(body),
        )
        .withColumn("records", StrictJsonParser.value_in(parsed))
        .withColumn(
            "parsed",
            when(is_unparsed, StrictJsonParser("array<string>", '["?"]').parse(body)),
        )
        .withColumn(
            "records",
            coalesce("records", cast_elements(StrictJsonParser.value_in(parsed))),
        )
        .withColumn(
            "parsed", when(is_unparsed, StrictJsonParser("string", '"?"').parse(body))
        )
        .withColumn("status", status)
        .drop("parsed")
    )


def explode_records(
    downloads_df: DataFrame, record: str = RAW_RECORD_SCHEMA
) -> DataFrame:
    """Explode downloads into one row per record, indexed by ``record_no``. Files without records get one null row.

    Every row includes its file's ``status``, so a single parse yields both the records and the
    report of unusable files. Supports streaming DataFrames.
    """
    metadata_cols = ["status", "file_id", "bulk_type", "landed_at"]
    exploded_df = parse_downloads(downloads_df, record).select(
        *metadata_cols, posexplode_outer("records").alias("record_no", "record")
    )
    return exploded_df.select(*metadata_cols, "record_no", "record.*")


def _explode_files(spark: SparkSession, path: str, record: str) -> DataFrame:
    """Explode a directory of files like ``explode_records``, parsing large one-record-per-line arrays in parallel.

    Files with any other layout that exceed ``MAX_BODY_BYTES`` get the status ``too_large``.
    """
    size = col("_metadata.file_size")
    large_files = Lookup(
        _scan_landed_files(spark, path, size > SPLIT_FROM_BYTES).drop("body"),
        ["file_id"],
    )
    records_df, file_status_df = parse_array_lines(
        spark.read.text(path, **_JSON_FILES).where(size > SPLIT_FROM_BYTES), record
    )
    truncated_df = large_files.table.join(
        file_status_df.where("is_cut"), "file_id", "left_semi"
    )
    unsplit_df = large_files.table.join(
        file_status_df.where("is_split or is_cut"), "file_id", "left_anti"
    ).select("file_id")
    unsplit_ids = collect_bounded(
        unsplit_df, MAX_UNSPLIT_FILES, "large files that cannot be split"
    )["file_id"].to_pylist()
    # This predicate is pushed down to the file listing, so the other large files are not reopened.
    needs_whole_read = (size <= SPLIT_FROM_BYTES) | file_id().isin(unsplit_ids)
    dfs_by_status = {
        OK: large_files.onto(records_df, "record_no"),
        "malformed": truncated_df,
        "too_large": _scan_landed_files(
            spark, path, needs_whole_read & (size > MAX_BODY_BYTES)
        ).drop("body"),
    }
    exploded_df = explode_records(
        _scan_landed_files(spark, path, needs_whole_read & (size <= MAX_BODY_BYTES)),
        record,
    )
    for status, df in dfs_by_status.items():
        exploded_df = exploded_df.unionByName(
            df.withColumn("status", lit(status)), allowMissingColumns=True
        )
    return exploded_df


def filter_usable_records(exploded_df: DataFrame) -> DataFrame:
    """Filter the output of ``explode_records`` to parsed records, dropping placeholder rows."""
    return exploded_df.where((col("status") == OK) & col("record_no").isNotNull()).drop(
        "status"
    )


def get_unusable_files(exploded_df: DataFrame) -> DataFrame:
    """Return the skipped files and their status."""
    return exploded_df.where(col("status") != OK).select(
        "file_id", "bulk_type", "status"
    )


def log_unusable_files(exploded_df: DataFrame, path: str) -> None:
    """Log a warning if any files were skipped, pointing to the table at ``path`` that lists them."""
    if skipped_count := get_unusable_files(exploded_df).count():
        log.warning(
            "Skipped %d unusable files; they are listed by status under %s",
            skipped_count,
            path,
        )


def load_records(
    spark: SparkSession, input_path: str, path: str, id_field: str | None = None
) -> DataFrame:
    """Parse downloads once into a typed table at ``path``, log unusable files, and return the records.

    If records have a string key such as a UUID, pass its name as ``id_field``; it is hashed to derive ``card_id``.
    """
    downloads_df = read_downloads(spark, input_path)
    record_schema = (
        f"{RAW_RECORD_SCHEMA}, `{id_field}` string" if id_field else RAW_RECORD_SCHEMA
    )
    if is_parquet(input_path):
        exploded_df = explode_records(
            repartition_small_scan(downloads_df, "file_id"), record_schema
        )
    else:
        exploded_df = _explode_files(spark, input_path, record_schema)
    if id_field:
        exploded_df = exploded_df.withColumn(
            "card_id", when(isnotnull(id_field), xxhash64(id_field))
        )
    stored_df = write_table(exploded_df, path, "status")
    log_unusable_files(stored_df, path)
    return filter_usable_records(stored_df)


def filter_records_with_id(records_df: DataFrame) -> DataFrame:
    """Drop records with a null ``card_id`` and log their count. Raise ``ValueError`` if every record lacks one."""
    total_count, id_count = records_df.agg(count("*"), count("card_id")).first()
    if total_count and not id_count:
        raise ValueError(
            f"None of the {total_count} records has a key; name the field that identifies a card as id_field."
        )
    if id_count < total_count:
        log.warning(
            "Left out %d of %d records, which have no key",
            total_count - id_count,
            total_count,
        )
    return records_df.where(col("card_id").isNotNull())
