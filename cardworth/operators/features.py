"""Prepare training data from the gold table: feature selection, encoding, scaling and splitting."""

import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, stddev_pop

from cardworth.functions.cards import category_label, log_price
from cardworth.functions.sampling import TEST_FRACTION, assign_split
from cardworth.models.spec import FeatureSpec
from cardworth.runtime import collect_bounded
from cardworth.schema import FEATURES, SEED, TARGET

# Classes are saved with every model, so a column with higher cardinality is rejected as non-categorical.
MAX_CLASSES = 1_000_000


def require_features(
    gold_df: DataFrame, features: Sequence[str] = FEATURES
) -> tuple[str, ...]:
    """Validate that the feature, rarity and target columns exist, and return the feature names."""
    if missing := [
        name
        for name in dict.fromkeys([*features, "rarity", TARGET])
        if name not in gold_df.columns
    ]:
        raise ValueError(f"The table lacks the columns: {', '.join(missing)}")
    return tuple(features)


def available_features(
    gold_df: DataFrame, features: Sequence[str] = FEATURES
) -> tuple[str, ...]:
    """Return the features present in the table, in order. The rarity and target columns are still required."""
    return require_features(
        gold_df, [name for name in features if name in gold_df.columns]
    )


def select_features(
    gold_df: DataFrame, features: Sequence[str] = FEATURES, lenient: bool = False
) -> DataFrame:
    """Select the key, feature and target columns. A missing feature raises an error unless ``lenient`` is set."""
    feature_cols = (
        available_features(gold_df, features)
        if lenient
        else require_features(gold_df, features)
    )
    return gold_df.select("card_id", *feature_cols, TARGET)


def fit_encoder(gold_df: DataFrame, features: Sequence[str] = FEATURES) -> FeatureSpec:
    """Fit a label encoder on the distinct rarities, in code-point order. The scaler is left as the identity."""
    feature_cols = require_features(gold_df, features)
    if "rarity" not in feature_cols:
        raise ValueError("The features must include rarity.")
    classes = collect_bounded(
        gold_df.select(category_label("rarity")).distinct(), MAX_CLASSES, "rarities"
    )
    return FeatureSpec(
        feature_cols,
        tuple(sorted(classes[0].to_pylist())),
        (0.0,) * len(feature_cols),
        (1.0,) * len(feature_cols),
    )


def fit_scaler(df: DataFrame, spec: FeatureSpec) -> FeatureSpec:
    """Add each encoded feature's mean and population standard deviation to the spec. Constant features scale to 0."""
    means, stddevs = df.agg(
        array(*map(avg, spec.names)), array(*map(stddev_pop, spec.names))
    ).first()
    centers = tuple(mean or 0.0 for mean in means)
    return replace(
        spec, centers=centers, spreads=tuple(stddev or 1.0 for stddev in stddevs)
    )


def with_label_and_split(
    gold_df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Filter to rows with a finite, non-negative price and add the ``label`` and ``split`` columns."""
    valid_df = gold_df.where(col(TARGET).between(0, sys.float_info.max))
    return valid_df.withColumns(
        {
            "label": log_price(TARGET),
            "split": assign_split("card_id", test_fraction, seed),
        }
    )


def encode_scorable_cards(cards_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Encode the cards with ``spec`` and drop those that cannot be scored."""
    return spec.encode(cards_df).where(col("problem").isNull()).drop("problem")


def prepare_training_rows(
    gold_df: DataFrame,
    spec: FeatureSpec,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return the encoded rows used for training and evaluation, with ``label`` and ``split`` columns."""
    return with_label_and_split(
        encode_scorable_cards(gold_df, spec), test_fraction, seed
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Filter to the ``train`` or ``test`` split."""
    return df.where(col("split") == split)
