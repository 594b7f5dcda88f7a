"""Backfills that run the streaming queries over a data directory until all available input is processed.

Pass the ``output`` of a previous call to resume from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from cardworth.models.network import PriceNetwork
from cardworth.models.trees import TreeEnsemble
from cardworth.plans.inputs import all_cards
from cardworth.runtime import new_work_dir
from cardworth.schema import VALUATION_DATE
from cardworth.streaming import jobs
from cardworth.streaming.runner import create_backfill_stream


def stream_gold_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the append-only history of gold rows, ingesting each download exactly once."""
    downloads, config = create_backfill_stream(
        spark, data_dir, "bulk_files", output or new_work_dir(spark, "gold-history")
    )
    return jobs.ingest_downloads(downloads, VALUATION_DATE, config).caught_up()


def stream_gold_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest state of each fetched card into the live gold table."""
    refreshes, config = create_backfill_stream(
        spark, data_dir, "card_refreshes", output or new_work_dir(spark, "live-gold")
    )
    return jobs.upsert_latest_cards(refreshes, VALUATION_DATE, config).caught_up()


def stream_price_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute running price statistics of fetched cards per day and rarity."""
    refreshes, config = create_backfill_stream(
        spark,
        data_dir,
        "card_refreshes",
        output or new_work_dir(spark, "price-profile"),
    )
    return jobs.profile_prices(refreshes, config).caught_up()


def stream_price_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the price of each fetched card with the saved boosted trees model."""
    refreshes, config = create_backfill_stream(
        spark, data_dir, "card_refreshes", output or new_work_dir(spark, "fetch-scores")
    )
    model = TreeEnsemble.load(spark, data_dir, "boosted_trees")
    return jobs.score_fetches(refreshes, model, VALUATION_DATE, config).caught_up()


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the hourly loss, dollar error and invalid prediction count of each training run."""
    prediction_log, config = create_backfill_stream(
        spark,
        data_dir,
        "prediction_log",
        output or new_work_dir(spark, "error-monitor"),
    )
    return jobs.monitor_errors(prediction_log, config).caught_up()


def stream_name_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the market price and the saved hybrid network's prediction for each name request."""
    requests, config = create_backfill_stream(
        spark, data_dir, "name_requests", output or new_work_dir(spark, "quotes")
    )
    network = PriceNetwork.load(spark, data_dir)
    return jobs.serve_price_quotes(
        requests, all_cards(spark, data_dir), network, config
    ).caught_up()
