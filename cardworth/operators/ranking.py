"""Skew-resistant exact ranks and order statistics that never sort a whole group in one task.

Rows are assigned to range buckets (the ``slice`` column) by an expression that is non-decreasing in the
sort order. Per-bucket counts give each bucket's offset, so rows only need sorting within their bucket.
Even a group that holds a third of the table is spread over as many tasks as it has buckets.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    call_function,
    col,
    count,
    desc,
    expr,
    lit,
    log1p,
    percentile_approx,
    shiftright,
    signum,
    struct,
    when,
)

from cardworth.runtime import checkpoint

BUCKET_BITS = 12

RankFunction = Callable[[Column], Column]


def hash_bucket(hash_col: Column | str, bits: int = 64) -> Column:
    """Map a uniform hash of the given bit width to evenly sized range buckets."""
    return shiftright(hash_col, bits - BUCKET_BITS)


def magnitude_bucket(value_col: str) -> Column:
    """Map distinct numeric values to log-scale buckets, each about 0.1% of the value's magnitude wide."""
    return (signum(value_col) * log1p(F.abs(value_col)) * 1024).cast("int")


def evenly_spaced_quantiles(value_col: str, num_quantiles: int) -> Column:
    """Aggregate to ``num_quantiles`` approximate quantiles, taken at the midpoints of equal-frequency bins."""
    probabilities = ", ".join(
        f"{(i + 0.5) / num_quantiles}D" for i in range(num_quantiles)
    )
    return percentile_approx(
        col(value_col).cast("double"), expr(f"array({probabilities})")
    )


def with_cumulative_count(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``rows_before``, the number of preceding rows in the group, and the group's ``total_rows``.

    ``df`` must have a ``slice`` column and a ``weight`` column, the number of rows that each row represents.
    """
    return _rank_within_buckets(
        df, _bucket_offsets(df, group_cols), group_cols, order_cols
    ).drop("slice")


def select_rows_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    ranks: Mapping[str, RankFunction],
) -> DataFrame:
    """Return a struct of ``order_cols`` at each named rank, per group.

    Ranks are 1-based and are functions of the group size. ``df`` must have ``slice`` and
    ``weight`` columns. Only buckets that contain a requested rank are sorted.
    """

    def contains_rank(offset_col: str, size_col: str, rank_fn: RankFunction) -> Column:
        return (rank_fn(col("total_rows")) - col(offset_col)).between(1, col(size_col))

    has_target_rank = array_contains(
        array(
            *(
                contains_rank("slice_start", "slice_rows", rank_fn)
                for rank_fn in ranks.values()
            )
        ),
        True,
    )
    target_buckets_df = _bucket_offsets(df, group_cols).where(has_target_rank)
    # Without grouping columns there is at most one target bucket per rank, so broadcasting is safe.
    ranked_df = _rank_within_buckets(
        df,
        target_buckets_df if group_cols else broadcast(target_buckets_df),
        group_cols,
        order_cols,
    )
    rank_aggs = [
        F.max(
            when(contains_rank("rows_before", "weight", rank_fn), struct(*order_cols))
        ).alias(name)
        for name, rank_fn in ranks.items()
    ]
    return ranked_df.groupBy(*group_cols).agg(*rank_aggs)


def order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, RankFunction],
) -> DataFrame:
    """Return the exact value at each named rank per group, ignoring nulls.

    Pre-aggregated input may supply its row counts in a ``weight`` column.
    """
    weight = F.sum("weight") if "weight" in df.columns else count("*")
    counts_df = checkpoint(
        df.where(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(weight.alias("weight"))
    )
    selected_df = select_rows_at_ranks(
        counts_df.withColumn("slice", magnitude_bucket(value_col)),
        group_cols,
        [value_col],
        ranks,
    )
    return selected_df.select(
        *group_cols, *(col(name)[value_col].alias(name) for name in ranks)
    )


def quantile_rank(numerator: int, denominator: int) -> RankFunction:
    """Return a rank function for ceil(size * numerator / denominator), using exact integer arithmetic."""
    return lambda size: call_function(
        "div", size * numerator + (denominator - 1), lit(denominator)
    )


def _bucket_offsets(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each bucket's offset in its group. The windows process one row per bucket, regardless of group size."""
    bucket_sizes_df = df.groupBy(*group_cols, "slice").agg(
        F.sum("weight").alias("slice_rows")
    )
    group_window = Window.partitionBy(*group_cols)
    return bucket_sizes_df.withColumns(
        {
            "slice_start": F.sum("slice_rows").over(group_window.orderBy("slice"))
            - col("slice_rows"),
            "total_rows": F.sum("slice_rows").over(group_window),
        }
    )


def _rank_within_buckets(
    df: DataFrame,
    offsets_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*group_cols, "slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows_before = (
        col("slice_start") + F.sum("weight").over(running_window) - col("weight")
    )
    return (
        df.join(offsets_df, [*group_cols, "slice"])
        .withColumn("rows_before", rows_before)
        .drop("slice_start", "slice_rows")
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle (``WindowGroupLimit``), so a skewed group
    shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).where(col("place") <= n)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_cols``. Rows are reduced map-side first."""
    return top_n_per_group(
        df, key_cols, [desc(column) for column in version_cols], 1
    ).drop("place")
