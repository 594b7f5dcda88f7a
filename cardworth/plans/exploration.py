"""Exploratory jobs that profile the catalogue, its prices and the predictive signal of its features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardworth.functions.cards import category_label
from cardworth.models.tokenizer import Tokenizer
from cardworth.operators import catalogue, profiling, signals
from cardworth.plans.etl import DATA_CARD, document_table
from cardworth.plans.inputs import load_encoded_rows, load_gold_rows, load_raw_cards
from cardworth.runtime import create_local_df, new_work_dir
from cardworth.schema import GOLD_COLUMNS
from cardworth.sources.tables import read_table, table_path, write_table


def lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested name in the catalogue, keeping unmatched requests."""
    return catalogue.look_up_names(
        read_table(spark, data_dir, "name_requests"), load_raw_cards(spark, data_dir)
    )


def one_card_per_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate printings to one card per design (``oracle_id``), with the price range across printings."""
    return catalogue.one_per_design(load_raw_cards(spark, data_dir))


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest fetches with the catalogue to find price changes and texts that need re-encoding."""
    return catalogue.changes_since(
        load_raw_cards(spark, data_dir), read_table(spark, data_dir, "card_refreshes")
    )


def dataset_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the data card of the gold table, and return its content with one row per field."""
    profile = document_table(
        load_gold_rows(spark, data_dir),
        f"{output or new_work_dir(spark, 'profile')}/{DATA_CARD}",
    )
    return create_local_df(
        spark, [tuple(row.values()) for row in profile], profiling.PROFILE_SCHEMA
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, empty and distinct values in each raw field used by the gold table."""
    return profiling.profile_missing_values(load_raw_cards(spark, data_dir))


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics for the gold table overall, by set, by rarity and by both."""
    return profiling.build_price_cube(load_gold_rows(spark, data_dir))


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per rarity, for choosing price bands and outlier thresholds."""
    gold_df = load_gold_rows(spark, data_dir).withColumn(
        "rarity", category_label("rarity")
    )
    return profiling.approximate_quantiles(
        gold_df, ["rarity"], "price_usd", (1, 25, 50, 75, 90, 99), "n_cards"
    )


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of names, designs and texts per release year, for sizing text encoding."""
    return profiling.distinct_counts_by_year(load_raw_cards(spark, data_dir))


def outlier_removal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the gold table without price outliers, and return each card's outlier flag and IQR fences."""
    flagged_df = profiling.flag_outliers(load_gold_rows(spark, data_dir))
    cleaned_df = flagged_df.where(~col("is_outlier")).select(*GOLD_COLUMNS)
    write_table(
        cleaned_df,
        table_path(output or new_work_dir(spark, "outliers"), "cleaned_gold"),
    )
    rarity = category_label("rarity").alias("rarity")
    return flagged_df.select(
        "card_id", rarity, "price_usd", "low_fence", "high_fence", "is_outlier"
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of each feature and the label, with separate train and test counts."""
    encoded_df, spec = load_encoded_rows(spark, data_dir)
    return signals.compute_histograms(encoded_df, [*spec.names, "label"])


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations between each feature and log price."""
    encoded_df, spec = load_encoded_rows(spark, data_dir)
    return signals.compute_correlations(encoded_df, spec.names)


def keyword_price_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the log prices of cards with and without each game symbol or keyword."""
    return signals.compute_keyword_lift(
        load_gold_rows(spark, data_dir, spread=True),
        Tokenizer.load(spark, data_dir).added,
    )
