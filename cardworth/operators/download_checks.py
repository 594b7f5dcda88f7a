"""Data quality checks on landed downloads before they are loaded."""

import json
from collections import Counter
from collections.abc import Iterator
from typing import Any, NoReturn

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    octet_length,
    sha2,
    when,
)

from cardworth.functions.cards import parse_price
from cardworth.operators.joins import Lookup
from cardworth.runtime import checkpoint
from cardworth.sources.downloads import OK, parse_downloads
from cardworth.tasks import ship_package

_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


def audit_downloads(downloads_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a per-file audit (status, counts and any earlier duplicate) and the invalid files with their bodies.

    Bodies are parsed once and compared by SHA-256 digest, so the bodies of valid files are never shuffled.
    """
    is_ok = col("status") == OK
    priced_records = F.filter(
        "records", lambda record: parse_price(record["prices"]["usd"]).isNotNull()
    )
    file_stats_df = parse_downloads(downloads_df).select(
        "file_id",
        "bulk_type",
        "landed_at",
        "status",
        octet_length("body").cast("bigint").alias("n_bytes"),
        array_size("records").cast("bigint").alias("n_records"),
        array_size(priced_records).cast("bigint").alias("n_priced"),
        when(is_ok, sha2("body", 256)).alias("digest"),
        when(~is_ok, col("body")).alias("body"),
    )
    file_stats_df = checkpoint(
        file_stats_df.fillna(0, ["n_bytes", "n_records", "n_priced"])
    )
    digest_counts_df = (
        file_stats_df.where(is_ok)
        .groupBy("digest")
        .agg(F.min("file_id").alias("first"), count("*").alias("n"))
    )
    audit_df = Lookup(digest_counts_df.where(col("n") > 1), ["digest"]).onto(
        file_stats_df, "file_id"
    )
    copy_of = when(col("first") < col("file_id"), col("first")).alias("copy_of")
    return (
        audit_df.select(
            "file_id",
            "bulk_type",
            "status",
            "n_bytes",
            "n_records",
            "n_priced",
            copy_of,
        ),
        file_stats_df.where(~is_ok).select(
            "file_id", "bulk_type", "landed_at", "status", "body"
        ),
    )


def profile_json_fields(downloads_df: DataFrame) -> DataFrame:
    """Count records and files for each combination of nested field path and JSON type.

    Objects can nest to any depth, which would take one SQL pass per level. Instead, each task
    traverses its files once and emits only partial counts.
    """
    ship_package(downloads_df.sparkSession)
    partial_counts_df = downloads_df.select("body").mapInArrow(
        _count_fields,
        "field_path string, json_type string, n_records bigint, n_files bigint",
    )
    totals_df = partial_counts_df.groupBy("field_path", "json_type").agg(
        F.sum("n_records").alias("n_records"), F.sum("n_files").alias("n_files")
    )
    non_null_type_count = count_if(col("json_type") != "null").over(
        Window.partitionBy("field_path")
    )
    return totals_df.withColumn("mixed", non_null_type_count > 1)


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        record_counts, file_counts = Counter(), Counter()
        for body in batch["body"]:
            field_counts = Counter(
                field
                for record in _parse_records(body.as_py())
                for field in _collect_field_types(record)
            )
            record_counts.update(field_counts)
            file_counts.update(field_counts.keys())
        if record_counts:
            columns = [
                *zip(*record_counts, strict=True),
                list(record_counts.values()),
                [file_counts[field] for field in record_counts],
            ]
            yield pa.record_batch(
                columns, names=["field_path", "json_type", "n_records", "n_files"]
            )


def _parse_records(body: str | None) -> list[dict[str, Any]]:
    def reject_constant(constant: str) -> NoReturn:
        raise ValueError(f"{constant} is not JSON")

    try:
        document = json.loads(
            body or "", parse_int=float, parse_constant=reject_constant
        )
    except (ValueError, RecursionError):
        return []
    return (
        [record for record in document if isinstance(record, dict)]
        if isinstance(document, list)
        else []
    )


def _collect_field_types(
    record: dict[str, Any], prefix: str = ""
) -> set[tuple[str, str]]:
    field_types = {
        (prefix + key, _JSON_TYPES[type(value)]) for key, value in record.items()
    }
    return field_types.union(
        *(
            _collect_field_types(value, f"{prefix}{key}.")
            for key, value in record.items()
            if type(value) is dict
        )
    )
