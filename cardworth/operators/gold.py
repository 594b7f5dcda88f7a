"""Build the gold table from raw catalogue records and report data quality issues found during cleaning."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from cardworth.functions.cards import (
    contains_flag,
    days_since,
    parse_digits_or_zero,
    is_finite,
    parse_date,
    parse_digits,
    parse_price,
    count_mana_symbols,
)
from cardworth.schema import COLOURS, CORE_FIELDS, DEVOTION_COLUMNS


def devotion_columns() -> list[Column]:
    """Return one column per colour, counting that colour's symbols in the mana cost."""
    return [
        count_mana_symbols("mana_cost", colour).alias(name)
        for colour, name in zip(COLOURS, DEVOTION_COLUMNS, strict=True)
    ]


def derive_fields(raw_df: DataFrame, as_of: date, *extra_cols: str) -> DataFrame:
    """Derive the gold columns for all records, including unpriced ones, and append ``extra_cols``."""
    return raw_df.select(
        "card_id",
        *CORE_FIELDS,
        parse_price().alias("price_usd"),
        parse_digits_or_zero("power").alias("power_num"),
        parse_digits_or_zero("toughness").alias("toughness_num"),
        *devotion_columns(),
        days_since("released_at", as_of).alias("days_since_release"),
        contains_flag("type_line", "Creature").alias("is_creature"),
        *extra_cols,
    )


def filter_priced(cards_df: DataFrame) -> DataFrame:
    """Drop rows with a null price. Zero and negative prices are kept."""
    return cards_df.where(col("price_usd").isNotNull())


def to_gold(raw_df: DataFrame, as_of: date, *extra_cols: str) -> DataFrame:
    """Build the gold table of priced records and their derived features, without a shuffle."""
    # The first filter is implied by the second, but only this form is pushed down to the Parquet scan.
    return filter_priced(
        derive_fields(raw_df.where(col("prices.usd").isNotNull()), as_of, *extra_cols)
    )


def get_dropped_records(raw_df: DataFrame) -> DataFrame:
    """Return the records excluded from the gold table, with all their columns plus a ``reason``."""
    reason = when(col("prices.usd").isNull(), "price_missing").otherwise(
        "price_unreadable"
    )
    return raw_df.where(parse_price().isNull()).withColumn("reason", reason)


def find_cleaning_issues(raw_df: DataFrame) -> DataFrame:
    """Return one row per card and data quality issue, flagging the issues that cause the card to be dropped."""
    raw_price = col("prices.usd")
    null_string = lit(None).cast("string")

    def check_parse_failure(raw_value: Column, parsed: Column) -> tuple[Column, Column]:
        return raw_value.isNotNull() & parsed.isNull(), raw_value

    checks = {
        "price_missing": (raw_price.isNull(), null_string),
        "price_unreadable": check_parse_failure(raw_price, parse_price()),
        "price_negative": (parse_price() < 0, raw_price),
        "power_zeroed": check_parse_failure(col("power"), parse_digits("power")),
        "toughness_zeroed": check_parse_failure(
            col("toughness"), parse_digits("toughness")
        ),
        "date_missing": (isnull("released_at"), null_string),
        "date_unreadable": check_parse_failure(
            col("released_at"), parse_date("released_at")
        ),
        "cmc_missing": (~is_finite("cmc"), null_string),
    }
    issue_structs = [
        when(condition, struct(lit(issue).alias("issue"), raw_value.alias("raw_value")))
        for issue, (condition, raw_value) in checks.items()
    ]
    issues_df = raw_df.select("card_id", inline(array(*issue_structs))).where(
        col("issue").isNotNull()
    )
    return issues_df.withColumn(
        "dropped", col("issue").isin("price_missing", "price_unreadable")
    )
