"""Data profiling and summary statistics for the card catalogue and its prices."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    log1p,
    map_from_arrays,
    percentile_approx,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from cardworth.functions.cards import category_label, is_finite, parse_date
from cardworth.functions.metrics import price_statistics
from cardworth.operators.joins import Lookup
from cardworth.operators.ranking import order_statistics, quantile_rank
from cardworth.runtime import create_local_df
from cardworth.schema import CORE_FIELDS, MISSING_LABEL, TARGET

PROFILE_SCHEMA = (
    "field string, field_no int, data_type string, description string, total_records bigint, "
    "price_count bigint, price_mean double, price_stddev double, price_min double, price_max double"
)

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def summarize_prices(
    gold_df: DataFrame, *group_cols: str, target: str = TARGET
) -> DataFrame:
    """Compute row counts and summary statistics of the target column in one pass."""
    count_aggs = [count("*").alias("total_records"), count(TARGET).alias("price_count")]
    prices_df = gold_df.select(*group_cols, col(target).cast("double").alias(TARGET))
    return prices_df.groupBy(*group_cols).agg(*count_aggs, *price_statistics())


def describe_fields(
    df: DataFrame, price_summary: Mapping[str, Any], target: str = TARGET
) -> list[dict[str, Any]]:
    """Build data card rows: each column's position, type and role, merged with one ``summarize_prices`` row."""
    return [
        {
            "field": name,
            "field_no": position,
            "data_type": data_type,
            "description": "Target Variable" if name == target else "ML Feature",
            **price_summary,
        }
        for position, (name, data_type) in enumerate(df.dtypes, 1)
    ]


def profile_missing_values(cards_df: DataFrame) -> DataFrame:
    """Compute null, empty and exact distinct counts for each raw field that the gold table reads."""
    fields = {name: col(name) for name in [*CORE_FIELDS, "prices.usd"]}
    # Adding zero normalises -0.0 to 0.0 so that both cast to the same string.
    fields["cmc"] = when(is_finite("cmc"), col("cmc") + 0.0).cast("string")
    field_structs = [
        struct(lit(name).alias("field"), value.alias("value"))
        for name, value in fields.items()
    ]
    counts_df = (
        cards_df.select(inline(array(*field_structs))).groupBy("field", "value").count()
    )
    all_fields_df = create_local_df(
        cards_df.sparkSession,
        [(name, None, 0) for name in fields],
        counts_df.schema.toDDL(),
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    profile_df = (
        counts_df.union(all_fields_df)
        .groupBy("field")
        .agg(
            F.sum("count").alias("n_rows"),
            count_where(isnull("value")).alias("n_null"),
            count_where(col("value") == "").alias("n_empty"),
            count("value").alias("n_distinct"),
            F.max(when(col("field") != "cmc", length("value"))).alias("max_length"),
        )
    )
    return profile_df.withColumn("null_share", try_divide("n_null", "n_rows"))


def build_price_cube(gold_df: DataFrame) -> DataFrame:
    """Aggregate price statistics at four grains: by set and rarity, by set, by rarity, and overall."""
    labelled_df = gold_df.select(
        category_label("set_name").alias("set_name"),
        category_label("rarity").alias("rarity"),
        TARGET,
    )
    grain = get(
        lit(["set_rarity", "set", "rarity", "all"]), grouping_id().cast("int")
    ).alias("grain")
    cube_df = labelled_df.cube("set_name", "rarity").agg(
        grain, count("*").alias("n_cards"), *price_statistics()
    )
    return cube_df.select("grain", *cube_df.drop("grain").columns).fillna(
        "", ["set_name", "rarity"]
    )


def approximate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    count_col: str,
) -> DataFrame:
    """Estimate a quantile per group and ``pct``, within 0.01% rank error, using a fixed-size mergeable sketch."""
    quantiles = percentile_approx(value_col, [pct / 100 for pct in percentiles], 10_000)
    quantiles_df = df.groupBy(*group_cols).agg(
        count("*").alias(count_col), quantiles.alias("quantiles")
    )
    exploded_quantiles = explode(
        map_from_arrays(lit(list(percentiles)), "quantiles")
    ).alias("pct", value_col)
    return quantiles_df.select(*group_cols, count_col, exploded_quantiles).select(
        *group_cols, "pct", count_col, value_col
    )


def distinct_counts_by_year(cards_df: DataFrame) -> DataFrame:
    """Estimate distinct names, designs and texts per release year. The ``all`` row merges the yearly sketches."""
    source_cols = {
        "n_names": "name",
        "n_designs": "oracle_id",
        "n_texts": "oracle_text",
    }
    year = when(
        parse_date("released_at").isNotNull(), substring("released_at", 1, 4)
    ).otherwise(MISSING_LABEL)
    # Hash the values first because HLL sketches ignore empty strings.
    sketches = [
        hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS).alias(
            name
        )
        for name, column in source_cols.items()
    ]
    yearly_df = cards_df.groupBy(year.alias("release_year")).agg(
        count("*").alias("n_cards"), *sketches
    )
    rollup_df = yearly_df.withColumn(
        "release_year", explode(array("release_year", lit("all")))
    )
    default_total_df = create_local_df(
        cards_df.sparkSession, [("all", 0)], "release_year string, n_cards bigint"
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
        for name in source_cols
    ]
    grouped = rollup_df.unionByName(default_total_df, allowMissingColumns=True).groupBy(
        "release_year"
    )
    return grouped.agg(F.sum("n_cards").alias("n_cards"), *estimates)


def flag_outliers(gold_df: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return cards with a non-negative price, adding per-rarity Tukey fences on log price and ``is_outlier``.

    The fences lie ``iqr_multiplier`` interquartile ranges beyond the exact quartiles.
    """
    priced_df = gold_df.where(col(TARGET) >= 0).withColumn(
        "peers", category_label("rarity")
    )
    quartiles_df = order_statistics(
        priced_df,
        ["peers"],
        TARGET,
        {"q1": quantile_rank(1, 4), "q3": quantile_rank(3, 4)},
    )
    q1, q3 = log1p("q1"), log1p("q3")
    fences_df = quartiles_df.select(
        "peers",
        (q1 - iqr_multiplier * (q3 - q1)).alias("low_fence"),
        (q3 + iqr_multiplier * (q3 - q1)).alias("high_fence"),
    )
    is_inlier = log1p(TARGET).between(col("low_fence") - 1e-9, col("high_fence") + 1e-9)
    return (
        Lookup(fences_df, ["peers"])
        .onto(priced_df)
        .drop("peers")
        .withColumn("is_outlier", ~is_inlier)
    )
