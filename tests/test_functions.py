"""Tests for column expressions against known inputs and outputs."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import coalesce, when

from cardworth.functions import cards, metrics, sampling
from cardworth.runtime import create_local_df


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "string"
):
    rows = (
        create_local_df(spark, [(value,) for value in cases], f"x {data_type}")
        .select("x", expression)
        .collect()
    )
    assert dict(rows) == cases


def test_parse_price_accepts_only_finite_decimals(spark):
    valid_prices = {
        "1.50": 1.5,
        " 2.50 ": 2.5,
        "0.00": 0.0,
        "-1.00": -1.0,
        "+3": 3.0,
        "2e1": 20.0,
        ".5": 0.5,
    }
    invalid_prices = [
        None,
        "",
        "N/A",
        "NaN",
        "Infinity",
        "1e999",
        "$4.20",
        "1,299.00",
        "1d",
        "0x10",
        "1" * 50_000 + "x",
    ]
    assert_expression_results(
        spark, cards.parse_price("x"), valid_prices | dict.fromkeys(invalid_prices)
    )


def test_parse_digits_returns_zero_for_invalid_values(spark):
    invalid_values = [
        None,
        "",
        "*",
        "1+*",
        "-1",
        "+2",
        "1.5",
        " 3",
        "3\n",
        "2147483648",
    ]
    assert_expression_results(
        spark,
        cards.parse_digits_or_zero("x"),
        {"007": 7, "2147483647": 2**31 - 1} | dict.fromkeys(invalid_values, 0),
    )


def test_count_mana_symbols_counts_only_exact_matches(spark):
    counts = {
        "{R}{R}{1}": 2,
        "{U}{B}{R}": 1,
        "{W}{W}": 0,
        "{R/G}": 0,
        "{r}": 0,
        "": 0,
        None: 0,
    }
    assert_expression_results(spark, cards.count_mana_symbols("x", "R"), counts)


def test_days_since_requires_valid_iso_date(spark):
    days_by_date = {"2024-12-31": 1, "2025-01-02": -1, "2024-02-29": 307}
    invalid_dates = [None, "TBA", "2019-02-30", "2020", "2020-1-5", "2020-01-05 "]
    assert_expression_results(
        spark,
        cards.days_since("x", date(2025, 1, 1)),
        days_by_date | dict.fromkeys(invalid_dates),
    )


def test_contains_flag_is_case_sensitive_and_never_null(spark):
    assert_expression_results(
        spark,
        cards.contains_flag("x", "Creature"),
        {"Relic Creature": 1, "creature": 0, None: 0},
    )


def test_negative_prices_have_null_label_but_predictions_are_not_clamped(spark):
    assert_expression_results(
        spark, cards.log_price("x"), {0.0: 0.0, -0.5: None, None: None}, "double"
    )
    assert_expression_results(
        spark,
        cards.log_price_to_usd("x"),
        {-1.0: pytest.approx(1 / math.e - 1)},
        "double",
    )


def test_split_hash_uses_md5_prefix(spark):
    assert_expression_results(
        spark, sampling.split_hash("x"), {7: 1409445407}, "bigint"
    )


def test_first_fold_is_the_test_split(spark):
    df = spark.range(5000).select(
        sampling.assign_split("id").alias("split"),
        sampling.assign_fold(5, "id").alias("fold"),
    )
    sizes = {
        (row.split, row.fold): row["count"]
        for row in df.groupBy("split", "fold").count().collect()
    }
    assert sizes.keys() == {
        ("test", 0),
        ("train", 1),
        ("train", 2),
        ("train", 3),
        ("train", 4),
    }
    assert all(900 < size < 1100 for size in sizes.values())


def measure(spark, price_prediction_pairs: list[tuple[float, float]]) -> dict:
    df = create_local_df(
        spark,
        [
            (price, math.log1p(prediction))
            for price, prediction in price_prediction_pairs
        ],
        "price_usd double, pred_log double",
    )
    return df.agg(*metrics.metric_aggregates()).first().asDict()


def test_metrics_match_known_values(spark):
    actual = measure(spark, [(0.5, 0.6), (2.0, 2.2), (15.0, 12.0), (120.0, 100.0)])
    del actual["msle"]
    expected = {
        "rmse": 10.112492,
        "mape": 1 / 6,
        "mape_bulk": 0.2,
        "mape_mid": 0.15,
        "mape_high_end": 1 / 6,
    }
    assert actual == pytest.approx(expected)


def test_mape_is_very_large_for_zero_price_and_null_for_empty_band(spark):
    actual = measure(spark, [(0.0, 1.0)])
    assert actual["mape_bulk"] == pytest.approx(2**52)
    assert actual["mape_mid"] is None


def test_price_band_boundaries(spark):
    band_name = coalesce(
        *(when(band.holds(), band.name) for band in metrics.PRICE_BANDS)
    )
    expected = {
        0.99: "bulk",
        1.0: "mid",
        50.0: "mid",
        50.01: None,
        100.0: None,
        100.01: "high_end",
    }
    prices_df = create_local_df(
        spark, [(price,) for price in expected], "price_usd double"
    )
    assert dict(prices_df.select("price_usd", band_name).collect()) == expected
