"""Streaming queries, each paired with a reader for its output table.

All queries write exactly once across restarts, count duplicate rows once no matter how late they arrive, and
produce the same table regardless of input order and batching.
"""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hour,
    isnull,
    lit,
    make_dt_interval,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cardworth.functions.cards import category_label, log_price_to_usd, parse_price
from cardworth.functions.metrics import (
    is_valid_prediction,
    mape,
    msle,
    price_statistics,
    rmse,
)
from cardworth.models.network import PriceNetwork
from cardworth.models.store import PriceModel
from cardworth.operators.evaluation import LOG_KEY
from cardworth.operators.gold import derive_fields, filter_priced
from cardworth.operators.joins import Lookup
from cardworth.operators.ranking import top_n_per_group
from cardworth.operators.scoring import score_cards
from cardworth.runtime import checkpoint
from cardworth.schema import CORE_FIELDS, GOLD_COLUMNS, to_ddl
from cardworth.sources.batch_tables import AppendTable, UpsertTable
from cardworth.sources.downloads import (
    OK,
    explode_records,
    log_unusable_files,
    filter_usable_records,
)
from cardworth.streaming.repeats import deduplicate_by_key
from cardworth.streaming.runner import StreamConfig, start

_QUOTE_SCHEMA_FIELDS = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "status": "string",
    "card_id": "bigint",
    "price_usd": "double",
    "pred_usd": "double",
}


class StreamingTable(NamedTuple):
    """A started streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def caught_up(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def ingest_downloads(
    downloads: DataFrame, as_of: date, config: StreamConfig
) -> StreamingTable:
    """Append the gold rows of each download to a Parquet table, with ``status`` set to ok.

    An unusable file produces one row with its status and is logged with its batch. Needs no state or shuffle.
    """
    spark = downloads.sparkSession
    metadata_cols = ["file_id", "record_no", "bulk_type"]
    gold_df = derive_fields(explode_records(downloads), as_of, "status", *metadata_cols)
    gold_df = gold_df.where((col("status") != OK) | col("price_usd").isNotNull())
    table = AppendTable(spark, config.table, gold_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_dir := table.add(str(batch_id), batch_df):
            log_unusable_files(
                spark.read.schema(gold_df.schema).parquet(batch_dir), batch_dir
            )

    query = start(spark, gold_df.writeStream.foreachBatch(write_batch), config)
    return StreamingTable(
        query,
        lambda: filter_usable_records(table.read()).select(
            *metadata_cols, *GOLD_COLUMNS
        ),
    )


def upsert_latest_cards(
    refreshes: DataFrame, as_of: date, config: StreamConfig
) -> StreamingTable:
    """Upsert the gold row of each card's latest fetch. Reads exclude cards whose latest fetch has no price."""
    latest_fetch = F.max(struct("fetched_at", "fetch_id", *CORE_FIELDS, "prices"))
    fetches = _deduplicate_fetches(
        refreshes.select("card_id", "fetched_at", "fetch_id", *CORE_FIELDS, "prices")
    )
    cards = fetches.groupBy("card_id").agg(
        latest_fetch.alias("newest"), count("*").alias("n_fetches")
    )
    gold_df = derive_fields(
        cards.select("card_id", "n_fetches", "newest.*"),
        as_of,
        "fetch_id",
        "fetched_at",
        "n_fetches",
    )
    gold_table = _start_upsert_query(gold_df, ["card_id"], "n_fetches", config)
    return gold_table._replace(read=lambda: filter_priced(gold_table.read()))


def profile_prices(
    refreshes: DataFrame, config: StreamConfig, late_after_seconds: int = 3600
) -> StreamingTable:
    """Maintain counts and price statistics per fetch date and rarity."""
    is_late = col("received_at") > col("fetched_at") + make_dt_interval(
        secs=lit(late_after_seconds)
    )
    fetches = _deduplicate_fetches(
        refreshes.select(
            "fetch_id",
            "card_id",
            col("fetched_at").cast("date").alias("fetch_day"),
            category_label("rarity").alias("rarity"),
            is_late.alias("is_late"),
            parse_price().alias("price_usd"),
        )
    )
    profile = fetches.groupBy("fetch_day", "rarity").agg(
        count("*").alias("n_fetches"),
        count_if("is_late").alias("n_late"),
        count("price_usd").alias("n_priced"),
        *price_statistics(),
    )
    return _start_upsert_query(profile, ["fetch_day", "rarity"], "n_fetches", config)


def score_fetches(
    refreshes: DataFrame, model: PriceModel, as_of: date, config: StreamConfig
) -> StreamingTable:
    """Append the price predicted from each fetched card's features, or the reason it could not be scored."""
    input_cols = [
        *model.spec.names,
        *(["oracle_text"] if isinstance(model, PriceNetwork) else []),
    ]
    fetches = derive_fields(refreshes, as_of, "fetch_id").select(
        "fetch_id", "card_id", "price_usd", *input_cols
    )
    cards = model.spec.encode(deduplicate_by_key(fetches, ["fetch_id"]))
    status = when(isnull("card_id"), "no_card").otherwise(
        coalesce("problem", lit("scored"))
    )
    pred_usd = when(status == "scored", log_price_to_usd(model.prediction())).alias(
        "pred_usd"
    )
    return _start_append_query(
        cards.select(
            "fetch_id", "card_id", status.alias("status"), "price_usd", pred_usd
        ),
        config,
    )


def monitor_errors(prediction_log: DataFrame, config: StreamConfig) -> StreamingTable:
    """Maintain error metrics and invalid prediction counts per hour, run, model and split."""
    # Truncate to the hour arithmetically so that the result does not depend on the session time zone.
    midnight = col("logged_at").cast("date").cast("timestamp_ntz")
    predictions = prediction_log.withColumn(
        "hour_start", midnight + make_dt_interval(hours=hour("logged_at"))
    )
    key_cols = ["hour_start", "run_name", "model", "split"]
    is_valid = is_valid_prediction()
    hourly_metrics = (
        deduplicate_by_key(predictions.drop("logged_at"), LOG_KEY)
        .groupBy(*key_cols)
        .agg(
            count("*").alias("n_rows"),
            count_if(~is_valid).alias("n_bad"),
            rmse(is_valid).alias("rmse"),
            mape(is_valid).alias("mape"),
            msle(is_valid).alias("msle"),
        )
    )
    return _start_upsert_query(hourly_metrics, key_cols, "n_rows", config)


def serve_price_quotes(
    requests: DataFrame, cards: DataFrame, model: PriceModel, config: StreamConfig
) -> StreamingTable:
    """Append the market price and predicted price of the first card with each requested name.

    ``cards`` holds the gold fields of the whole catalogue. Each name is scored once at startup, so
    a micro-batch of requests only needs a join.
    """
    first_card_per_name = top_n_per_group(
        cards.where(col("name").isNotNull()), ["name"], ["card_id"], 1
    )
    price_lookup = Lookup(
        score_cards(first_card_per_name, model, "name").drop("pred_log"), ["name"]
    )
    status = (
        when(isnull("card_id"), "not_found")
        .when(isnull("pred_usd"), "not_scorable")
        .otherwise("quoted")
    )
    table = AppendTable(
        requests.sparkSession, config.table, to_ddl(_QUOTE_SCHEMA_FIELDS)
    )

    def write_quotes(batch_df: DataFrame, batch_id: int) -> None:
        batch_lookup = price_lookup
        if not price_lookup.is_small:
            # Checkpoint the batch: it is read more than once here, but its state must be updated only once.
            batch_df = checkpoint(batch_df)
            batch_lookup = price_lookup.narrowed_to(batch_df)
        table.add(
            str(batch_id),
            batch_lookup.onto(batch_df, "request_id")
            .withColumn("status", status)
            .select(*_QUOTE_SCHEMA_FIELDS),
        )

    writer = deduplicate_by_key(requests, ["request_id"]).writeStream.foreachBatch(
        write_quotes
    )
    return StreamingTable(start(requests.sparkSession, writer, config), table.read)


def _deduplicate_fetches(refreshes: DataFrame) -> DataFrame:
    return deduplicate_by_key(refreshes.where(col("card_id").isNotNull()), ["fetch_id"])


def _start_append_query(df: DataFrame, config: StreamConfig) -> StreamingTable:
    """Append through Spark's file sink, whose metadata log hides the files of uncommitted batches."""
    spark = df.sparkSession
    writer = df.writeStream.format("parquet").option("path", config.table)
    return StreamingTable(
        start(spark, writer, config),
        lambda: spark.read.schema(df.schema).parquet(config.table),
    )


def _start_upsert_query(
    agg_df: DataFrame, key_cols: Sequence[str], count_col: str, config: StreamConfig
) -> StreamingTable:
    """Upsert the groups changed by each batch. A group's row count only increases, so it serves as the version."""
    table = UpsertTable(
        agg_df.sparkSession, config.table, agg_df.schema, key_cols, [count_col]
    )
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.merge(str(batch_id), batch_df)
    )
    return StreamingTable(start(agg_df.sparkSession, writer, config), table.read)
