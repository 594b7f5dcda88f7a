"""Shared loaders for the input DataFrames that jobs read from a data directory.

Set ``spread`` to repartition a table with few files across all cores, for jobs with expensive per-row work.
"""

from pyspark.sql import DataFrame, SparkSession

from cardworth.models.spec import FeatureSpec
from cardworth.operators.features import (
    fit_encoder,
    filter_split,
    prepare_training_rows,
)
from cardworth.operators.gold import derive_fields, to_gold
from cardworth.runtime import repartition_small_scan
from cardworth.schema import VALUATION_DATE
from cardworth.sources.tables import read_table


def load_raw_cards(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Load the raw card catalogue."""
    cards_df = read_table(spark, data_dir, "cards")
    return repartition_small_scan(cards_df) if spread else cards_df


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the predictions logged by past training runs."""
    return read_table(spark, data_dir, "prediction_log")


def all_cards(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Load all cards, including unpriced ones, with the gold columns derived."""
    return derive_fields(load_raw_cards(spark, data_dir, spread), VALUATION_DATE)


def load_gold_rows(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Compute the gold table rows directly from the raw catalogue."""
    return to_gold(load_raw_cards(spark, data_dir, spread), VALUATION_DATE)


def load_encoded_rows(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> tuple[DataFrame, FeatureSpec]:
    """Fit the encoder on the gold rows, and return the encoded training rows and the feature spec."""
    spec = fit_encoder(load_gold_rows(spark, data_dir))
    return prepare_training_rows(load_gold_rows(spark, data_dir, spread), spec), spec


def load_test_cards(spark: SparkSession, data_dir: str, spec: FeatureSpec) -> DataFrame:
    """Load the scorable cards in the test split, encoded with a saved model's ``spec``."""
    return filter_split(
        prepare_training_rows(load_gold_rows(spark, data_dir, spread=True), spec),
        "test",
    )
