"""Individual transformations from the larger jobs, each applied to a full table to compare input and output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cardworth.functions import cards, metrics, text
from cardworth.operators import features
from cardworth.operators.evaluation import RUN_MODEL_KEY, get_valid_predictions
from cardworth.operators.gold import devotion_columns, filter_priced
from cardworth.operators.profiling import summarize_prices
from cardworth.plans.inputs import load_gold_rows, prediction_log, load_raw_cards
from cardworth.schema import CORE_FIELDS, VALUATION_DATE


def core_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw columns needed for modelling, extracting the USD price from the ``prices`` struct."""
    return load_raw_cards(spark, data_dir).select(
        "card_id", *CORE_FIELDS, col("prices.usd").alias("price_text")
    )


def price_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw price string with its parsed numeric value."""
    prices_df = core_projection(spark, data_dir).select("card_id", "price_text")
    return prices_df.withColumn("price_usd", cards.parse_price("price_text"))


def drop_unpriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core columns of the cards that have a price."""
    price_col = cards.parse_price().alias("price_usd")
    return filter_priced(
        load_raw_cards(spark, data_dir).select("card_id", *CORE_FIELDS, price_col)
    )


def digits_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw power and toughness strings with their parsed numeric values."""
    numeric_cols = [
        cards.parse_digits_or_zero(name).alias(f"{name}_num")
        for name in ("power", "toughness")
    ]
    return load_raw_cards(spark, data_dir).select(
        "card_id", "power", "toughness", *numeric_cols
    )


def symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mana cost with its symbol count per colour."""
    return load_raw_cards(spark, data_dir).select(
        "card_id", "mana_cost", *devotion_columns()
    )


def days_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release date with the card's age in days as of the valuation date."""
    age_col = cards.days_since("released_at", VALUATION_DATE).alias(
        "days_since_release"
    )
    return load_raw_cards(spark, data_dir).select("card_id", "released_at", age_col)


def contains_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each type line with a flag indicating whether the card is a creature."""
    is_creature = cards.contains_flag("type_line", "Creature").alias("is_creature")
    return load_raw_cards(spark, data_dir).select("card_id", "type_line", is_creature)


def fill_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's rules text, replacing nulls with an empty string."""
    return load_raw_cards(spark, data_dir).select(
        "card_id", text.fill_null_text("oracle_text").alias("oracle_text")
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all model features and the target from the gold table."""
    return features.select_features(load_gold_rows(spark, data_dir))


def select_available_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the target and the model features available on priced cards before feature engineering."""
    return features.select_features(drop_unpriced(spark, data_dir), lenient=True)


def log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price in the gold table with its log-transformed training label."""
    return load_gold_rows(spark, data_dir).select(
        "card_id", "price_usd", cards.log_price().alias("label")
    )


def inverse_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of the prediction log with each prediction converted back to USD."""
    return get_valid_predictions(prediction_log(spark, data_dir)).withColumn(
        "pred_usd", cards.log_price_to_usd()
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the catalogue and in the gold table."""
    return load_raw_cards(spark, data_dir).agg(
        count("*").alias("n_cards"), count(cards.parse_price()).alias("n_gold")
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, sample standard deviation and range of prices in the gold table."""
    return summarize_prices(load_gold_rows(spark, data_dir))


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE in USD for each logged epoch and split."""
    return _aggregate_per_epoch(spark, data_dir, metrics.rmse().alias("rmse"))


def mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute percentage error for each logged epoch and split."""
    return _aggregate_per_epoch(spark, data_dir, metrics.mape().alias("mape"))


def msle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared log error for each logged epoch and split."""
    return _aggregate_per_epoch(spark, data_dir, metrics.msle().alias("msle"))


def _aggregate_per_epoch(
    spark: SparkSession, data_dir: str, measure: Column
) -> DataFrame:
    return (
        get_valid_predictions(prediction_log(spark, data_dir))
        .groupBy(*RUN_MODEL_KEY, "epoch", "split")
        .agg(measure)
    )
