"""Skew-resistant joins for tables where a single key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from cardworth.runtime import checkpoint

MAX_BROADCAST_BYTES = 32 * 2**20


class Lookup:
    """A lookup table with one row per key, checkpointed once and joined to any number of large tables.

    Its estimated size determines the join strategy. A small table is broadcast; a large one uses a
    salted join, which spreads the rows of a hot key across all shuffle partitions.
    """

    def __init__(self, lookup_df: DataFrame, key: Sequence[str]):
        self.table = checkpoint(lookup_df)
        self.key = list(key)
        row_bytes = sum(
            _estimate_size_bytes(col(field.name), field.dataType)
            for field in lookup_df.schema
        )
        (total_bytes,) = self.table.agg(F.sum(row_bytes)).first()
        self.is_small = (total_bytes or 0) <= MAX_BROADCAST_BYTES

    def narrowed_to(self, df: DataFrame) -> "Lookup":
        """Filter the lookup to the keys in ``df`` without shuffling it, if those keys are small enough to broadcast."""
        distinct_keys = Lookup(df.select(*self.key).distinct(), self.key)
        if not distinct_keys.is_small:
            return self
        return Lookup(
            self.table.join(broadcast(distinct_keys.table), self.key, "left_semi"),
            self.key,
        )

    def onto(self, df: DataFrame, salt_by: str = "card_id") -> DataFrame:
        """Left-join the lookup onto ``df``. The ``salt_by`` column should vary within each join key."""
        if self.is_small:
            return df.join(broadcast(self.table), self.key, "left")
        n_salts = 4 * df.sparkSession.sparkContext.defaultParallelism
        salted_df = df.withColumn("salt", pmod(xxhash64(salt_by), lit(n_salts)))
        # Replicate each lookup row only for the salts that occur with its key, so rare keys add no overhead.
        replicated_df = (
            salted_df.select(*self.key, "salt")
            .distinct()
            .join(self.table.hint("merge"), self.key)
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self.key, "salt"], "left"
        ).drop("salt")


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a join, including nested data, erring on the high side."""
    overhead = lit(16).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            return overhead + coalesce(octet_length(value), lit(0))
        case ArrayType(elementType=NumericType()):
            return overhead + 8 * coalesce(array_size(value), lit(0))
        case ArrayType(elementType=element_type):
            total = aggregate(
                value,
                overhead,
                lambda acc, x: acc + _estimate_size_bytes(x, element_type),
            )
            return coalesce(total, overhead)
        case StructType():
            return sum(
                (
                    _estimate_size_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                overhead,
            )
    return overhead
