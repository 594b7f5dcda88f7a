"""ETL jobs that build gold tables from raw catalogue data and keep them up to date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, timestamp_diff

from cardworth.operators.download_checks import audit_downloads, profile_json_fields
from cardworth.operators.features import select_features
from cardworth.operators.gold import (
    find_cleaning_issues,
    derive_fields,
    get_dropped_records,
    filter_priced,
    to_gold,
)
from cardworth.operators.profiling import describe_fields, summarize_prices
from cardworth.operators.ranking import latest_per_key
from cardworth.plans.inputs import load_gold_rows
from cardworth.runtime import run_concurrently, repartition_small_scan, new_work_dir
from cardworth.schema import (
    CORE_FIELDS,
    GOLD_COLUMNS,
    GOLD_FIELDS,
    TARGET,
    VALUATION_DATE,
    to_ddl,
)
from cardworth.sources import files
from cardworth.sources.batch_tables import UpsertTable
from cardworth.sources.downloads import (
    filter_records_with_id,
    load_records,
    read_downloads,
)
from cardworth.sources.reports import report_rows, write_data_card
from cardworth.sources.tables import (
    load_gold,
    read_catalogue,
    read_table,
    table_path,
    write_json_table,
    write_table,
)

DATA_CARD = "dataset_schema.md"


def publish_gold(
    spark: SparkSession, input_path: str, output_path: str, as_of: date
) -> DataFrame:
    """Clean a catalogue and write the gold table to ``output_path``, with its data card in the same directory."""
    gold_df = write_table(
        to_gold(read_catalogue(spark, input_path), as_of), output_path
    )
    document_table(gold_df, files.sibling_path(spark, output_path, DATA_CARD))
    return gold_df


def document_table(
    df: DataFrame, path: str, key: str = "card_id", target: str = TARGET
) -> list[dict]:
    """Write a data card for any table based on its schema, and return the data card's rows."""
    profile = describe_fields(
        df.drop(key), summarize_prices(df, target=target).first().asDict(), target
    )
    write_data_card(df.sparkSession, path, profile)
    return profile


def publish_downloads(
    spark: SparkSession,
    input_path: str,
    output: str,
    as_of: date,
    id_field: str | None = None,
) -> DataFrame:
    """Publish one gold table per download type, using the latest record for each card.

    Under ``output``, tables are written to ``gold.parquet/bulk_type=<type>`` and their data cards to
    ``data_cards/bulk_type=<type>``. ``records.parquet`` lists all records and the invalid files.
    Records missing ``card_id`` (or the string field ``id_field``, if given) are skipped and
    reported. If no record has a key, nothing is published.
    """
    records_df = filter_records_with_id(
        load_records(spark, input_path, table_path(output, "records"), id_field)
    )
    latest_df = latest_per_key(
        records_df, ["bulk_type", "card_id"], ["landed_at", "file_id", "record_no"]
    )
    gold_df = to_gold(latest_df, as_of, "bulk_type", "file_id").select(
        "bulk_type", "file_id", *GOLD_COLUMNS
    )
    gold_df = write_table(gold_df, table_path(output, "gold"), "bulk_type")
    bulk_types_df = read_downloads(spark, input_path).select("bulk_type").distinct()
    price_stats_df = bulk_types_df.join(
        summarize_prices(gold_df, "bulk_type"), "bulk_type", "left"
    )
    for stats in report_rows(
        price_stats_df.fillna(0, ["total_records", "price_count"])
    ):
        data_card_dir = f"{output}/data_cards/bulk_type={files.sanitize_name(stats.pop('bulk_type'))}"
        write_data_card(
            spark,
            f"{data_card_dir}/{DATA_CARD}",
            describe_fields(gold_df.select(*GOLD_FIELDS), stats),
        )
    return gold_df


def open_gold_upsert_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the gold table that card refreshes are upserted into.

    A card that loses its price is kept as an unpriced tombstone, so an older fetch cannot restore it.
    Apply ``filter_priced`` when reading the table.
    """
    schema = to_ddl(
        {**GOLD_COLUMNS, "fetch_id": "bigint", "fetched_at": "timestamp_ntz"}
    )
    return UpsertTable(spark, path, schema, ["card_id"], ["fetched_at", "fetch_id"])


def merge_refreshes(
    table: UpsertTable, refreshes_df: DataFrame, as_of: date, batches: int = 2
) -> None:
    """Upsert card refreshes into the table, in batches covering equal intervals of arrival time.

    Batch names are derived from their content, so a restart skips exactly the batches already merged.
    """
    fetches_df = refreshes_df.where(col("card_id").isNotNull())
    arrival_ts = timestamp_diff(
        "SECOND", lit("1970-01-01").cast("timestamp_ntz"), col("received_at")
    )
    min_ts, max_ts = fetches_df.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
    if min_ts is None:
        return
    fetches_df = fetches_df.withColumn(
        "batch", floor((arrival_ts - min_ts) * batches / (max_ts - min_ts + 1))
    )
    digests_df = fetches_df.groupBy("batch").agg(
        count("*").alias("n"), F.sum(F.hash("fetch_id")).alias("digest")
    )
    for batch in report_rows(digests_df.orderBy("batch")):
        batch_name = "{batch}_{n}_{digest}".format(**batch)
        if not table.has_batch(batch_name):
            latest_df = latest_per_key(
                fetches_df.where(col("batch") == batch["batch"]),
                table.key,
                table.version,
            )
            table.merge(
                batch_name, derive_fields(latest_df, as_of, "fetch_id", "fetched_at")
            )


def gold_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return the cleaned feature table that every model trains on."""
    output = output or new_work_dir(spark, "gold")
    return publish_gold(
        spark, table_path(data_dir, "cards"), table_path(output, "gold"), VALUATION_DATE
    )


def gold_etl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a gold table for each type of landed download, and return them as one DataFrame."""
    output = output or new_work_dir(spark, "downloads")
    return publish_downloads(
        spark, table_path(data_dir, "bulk_files"), output, VALUATION_DATE
    )


def gold_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all refreshes into the gold table and return it; ``fetch_id`` identifies each row's source fetch."""
    table = open_gold_upsert_table(
        spark, output or new_work_dir(spark, "refreshed-gold")
    )
    table.initialize(load_gold_rows(spark, data_dir))
    merge_refreshes(
        table, read_table(spark, data_dir, "card_refreshes"), VALUATION_DATE
    )
    return filter_priced(table.read()).drop("fetched_at")


def json_array_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the core fields and raw price string of every record in the valid downloads."""
    output = output or new_work_dir(spark, "scan")
    records_df = load_records(
        spark, table_path(data_dir, "bulk_files"), table_path(output, "records")
    )
    return records_df.select(
        "file_id",
        "record_no",
        "card_id",
        *CORE_FIELDS,
        col("prices.usd").alias("price_text"),
    )


def bulk_file_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find malformed, empty and duplicate downloads, and quarantine the invalid ones."""
    audit_df, invalid_df = audit_downloads(_load_downloads(spark, data_dir))
    write_table(
        invalid_df,
        table_path(output or new_work_dir(spark, "audit"), "quarantined_files"),
    )
    return audit_df


def json_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nested JSON fields present in the downloads and flag those with mixed types."""
    return profile_json_fields(_load_downloads(spark, data_dir))


def cleaning_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the records dropped and values replaced during cleaning, and quarantine the dropped cards."""
    cards_df = read_catalogue(spark, table_path(data_dir, "cards"))
    write_table(
        get_dropped_records(cards_df),
        table_path(output or new_work_dir(spark, "audit"), "quarantined_cards"),
    )
    return find_cleaning_issues(cards_df)


def table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gold table as Parquet and JSON, and read the model columns back from each."""
    gold_df = load_gold_rows(spark, data_dir)
    export_dir = new_work_dir(spark, "export")
    paths = {"parquet": f"{export_dir}/gold.parquet", "json": f"{export_dir}/gold.json"}
    run_concurrently(
        spark,
        lambda: write_table(gold_df, paths["parquet"]),
        lambda: write_json_table(gold_df, paths["json"]),
    )
    parquet_df, json_df = (
        select_features(load_gold(spark, path)).select(
            lit(source_format).alias("source_format"), "*"
        )
        for source_format, path in paths.items()
    )
    return parquet_df.unionByName(json_df)


def _load_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_downloads(spark, table_path(data_dir, "bulk_files")), "file_id"
    )
