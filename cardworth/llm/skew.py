"""Key salting for skewed data, without collecting or broadcasting an entire table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

_MIN_SALTED_KEYS = 1_000
_ROWS_PER_SALT = 64


def with_salt(
    df: DataFrame, key_counts: DataFrame, key: list[str], spread_by: str
) -> DataFrame:
    """Add a ``salt`` column that splits hot keys by a hash of ``spread_by`` and is 0 for all other keys.

    ``key_counts`` has one row per key, with its approximate row count in ``size``. A few keys per core are salted,
    so any unsalted key has less than one core's share of the rows. Only the list of hot keys is broadcast.
    """
    return (
        _with_salt_counts(df, key_counts, key)
        .withColumn("salt", pmod(xxhash64(spread_by), "parts"))
        .drop("parts")
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, key: list[str], spread_by: str
) -> DataFrame:
    """Left-join ``lookup`` to ``df``, replicating the lookup row of each hot key across its salt values.

    ``lookup`` must have unique keys and a ``size`` column. It is read twice, so it should be checkpointed.
    """
    replicated = _with_salt_counts(lookup, lookup, key).withColumn(
        "salt", explode(sequence(lit(0), col("parts") - 1))
    )
    replicated = replicated.drop("parts", "size").hint("merge")
    return (
        with_salt(df, lookup, key, spread_by)
        .join(replicated, [*key, "salt"], "left")
        .drop("salt")
    )


def _with_salt_counts(
    df: DataFrame, key_counts: DataFrame, key: list[str]
) -> DataFrame:
    salt_limit = max(
        _MIN_SALTED_KEYS, 4 * df.sparkSession.sparkContext.defaultParallelism
    )
    hot_keys = (
        key_counts.where(col("size") > _ROWS_PER_SALT)
        .orderBy(desc("size"), *key)
        .limit(salt_limit)
    )
    n_salts = least(ceil(col("size") / _ROWS_PER_SALT), lit(salt_limit)).alias("parts")
    return df.join(broadcast(hot_keys.select(*key, n_salts)), key, "left").fillna(
        {"parts": 1}
    )
