"""Repeatable randomness. Each value depends on the seed and the card alone, never on row order."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    floor,
    lit,
    md5,
    substring,
    when,
    xxhash64,
)

from cardworth.schema import SEED

TEST_FRACTION = 0.2
_SPLIT_BUCKETS = 10_000


def split_hash(key: Column | str = "card_id", seed: int = SEED) -> Column:
    """The first 32 bits of the MD5 of ``<seed>:<key>``, which any other tool can reproduce."""
    digest = md5(concat_ws(":", lit(seed), key))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def assign_split(
    key: Column | str = "card_id", test_share: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """``test`` for about ``test_share`` of the keys, else ``train``."""
    return when(
        split_hash(key, seed) % _SPLIT_BUCKETS < round(test_share * _SPLIT_BUCKETS),
        "test",
    ).otherwise("train")


def assign_fold(folds: int, key: Column | str = "card_id", seed: int = SEED) -> Column:
    """A cross-validation fold from 0. With five folds, fold 0 is the usual test split."""
    return floor(split_hash(key, seed) % _SPLIT_BUCKETS * folds / _SPLIT_BUCKETS).cast(
        "int"
    )


def shuffle_key(
    epoch: Column | int, key: Column | str = "card_id", seed: int = SEED
) -> Column:
    """A uniform 64-bit number that orders the rows anew for each epoch."""
    return xxhash64(lit(seed), lit(epoch), key)
