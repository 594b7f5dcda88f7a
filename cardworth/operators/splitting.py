"""Exact-size train/test splits and per-epoch batch shuffling, without a global sort."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, explode, lit, struct, when

from cardworth.functions.sampling import TEST_FRACTION, shuffle_key, split_hash
from cardworth.operators.features import filter_split
from cardworth.operators.ranking import (
    BUCKET_BITS,
    evenly_spaced_quantiles,
    hash_bucket,
    select_rows_at_ranks,
    quantile_rank,
    with_cumulative_count,
)
from cardworth.runtime import checkpoint
from cardworth.schema import SEED


def exact_split(
    cards_df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add a ``split`` column that is ``test`` for exactly the ceil(n * test_fraction) cards with the lowest hashes.

    Only the cutoff (the last test card's sort key) is computed; rows are compared with it rather than shuffled.
    If ``among`` is a subset of the cards, the fraction is exact for that subset and the rest use the same cutoff.
    """
    fraction = Fraction(test_fraction).limit_denominator(10_000)
    sort_key = struct(split_hash("card_id", seed).alias("hash"), "card_id")
    keys_df = (
        (cards_df if among is None else among)
        .select(sort_key.alias("place"))
        .select("place.*")
    )
    bucketed_df = keys_df.withColumns(
        {"slice": hash_bucket("hash", bits=32), "weight": lit(1)}
    )
    cutoff_row = (
        select_rows_at_ranks(
            bucketed_df,
            [],
            ["hash", "card_id"],
            {"last": quantile_rank(*fraction.as_integer_ratio())},
        )
        .first()
        .last
    )
    if cutoff_row is None:
        return cards_df.withColumn("split", lit("train"))
    cutoff = struct(
        *(
            lit(value).cast("bigint").alias(name)
            for name, value in cutoff_row.asDict().items()
        )
    )
    return cards_df.withColumn(
        "split", when(sort_key <= cutoff, "test").otherwise("train")
    )


def assign_batches(
    df: DataFrame, epochs: Sequence[int], batch_size: int = 32, seed: int = SEED
) -> DataFrame:
    """Assign each card a ``batch_no`` and a position within the batch (``seat``) for every epoch.

    The whole train split is reshuffled each epoch; the test split stays in ``card_id`` order.
    """
    cards_df = checkpoint(df.select("card_id", "split", lit(1).alias("weight")))
    exploded_epochs = explode(lit(list(epochs)))
    train_df = filter_split(cards_df, "train").withColumn("epoch", exploded_epochs)
    train_df = train_df.withColumn("order", shuffle_key(col("epoch"), "card_id", seed))
    train_df = with_cumulative_count(
        train_df.withColumn("slice", hash_bucket("order")),
        ["epoch"],
        ["order", "card_id"],
    )
    test_df = with_cumulative_count(
        with_quantile_bucket(filter_split(cards_df, "test"), "card_id"),
        ["split"],
        ["card_id"],
    )
    ranked_df = train_df.drop("order").unionByName(
        test_df.withColumn("epoch", exploded_epochs)
    )
    return ranked_df.select(
        "epoch",
        "card_id",
        "split",
        call_function("div", col("rows_before"), lit(batch_size)).alias("batch_no"),
        (col("rows_before") % batch_size).cast("int").alias("seat"),
    )


def with_quantile_bucket(df: DataFrame, key_col: str) -> DataFrame:
    """Add a ``slice`` column of equal-frequency buckets for a unique numeric key, regardless of its distribution."""
    boundaries = df.agg(evenly_spaced_quantiles(key_col, 2**BUCKET_BITS)).first()[
        0
    ] or [0.0]
    splits = [float("-inf"), *sorted(set(boundaries)), float("inf")]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=key_col, outputCol="slice"
    ).transform(df)
    return bucketed_df.withColumn("slice", col("slice").cast("bigint"))
