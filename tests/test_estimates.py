"""Tests for jobs with approximate or randomized results, checked within bounds: sketches and random shuffling."""

import math
from bisect import bisect_left, bisect_right
from itertools import combinations

import numpy as np
import pytest

from cardworth.operators.splitting import assign_batches
from cardworth.plans import (
    etl_sql,
    evaluation,
    evaluation_sql,
    exploration,
    preparation,
)
from cardworth.plans.inputs import load_encoded_rows
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows, run_sql

pytestmark = pytest.mark.parametrize(
    "tables", ["medium", "odd", "empty"], indirect=True
)


def assert_quantiles_within_tolerance(
    estimates: dict[tuple, tuple[int, float]],
    values_by_group: dict[tuple, list[float]],
    percentiles: tuple[int, ...],
):
    assert estimates.keys() == {
        (*key, percentile) for key in values_by_group for percentile in percentiles
    }
    for (*key, percentile), (count, estimate) in estimates.items():
        values = sorted(values_by_group[tuple(key)])
        tolerance = abs(estimate) * 1e-9
        ranks = range(
            bisect_left(values, estimate - tolerance) + 1,
            bisect_right(values, estimate + tolerance) + 1,
        )
        assert count == len(values)
        assert any(
            abs(rank - percentile * count / 100) <= 0.001 * count + 1 for rank in ranks
        )


def test_price_quantiles(spark, tables):
    exact = run_sql(
        tables,
        f"SELECT coalesce(rarity, 'None') AS r, list(price_usd) AS v FROM ({etl_sql.GOLD_TABLE}) GROUP BY r",
    )
    estimates = {
        row[:2]: row[2:]
        for row in exploration.price_quantiles_approx(spark, tables).collect()
    }
    assert_quantiles_within_tolerance(
        estimates,
        {(row["r"],): row["v"] for row in exact.to_pylist()},
        (1, 25, 50, 75, 90, 99),
    )


def test_error_quantiles(spark, tables):
    exact = run_sql(
        tables,
        f"SELECT run_name, model, list(pct_miss) AS v FROM ({evaluation_sql.FINAL_TEST_ROWS}) GROUP BY ALL",
    )
    estimates = {
        row[:3]: row[3:]
        for row in evaluation.error_quantiles_approx(spark, tables).collect()
    }
    assert_quantiles_within_tolerance(
        estimates,
        {(row["run_name"], row["model"]): row["v"] for row in exact.to_pylist()},
        (50, 90, 99),
    )


def test_distinct_counts(spark, tables):
    counts_sql = "[count(*), count(DISTINCT name), count(DISTINCT oracle_id), count(DISTINCT oracle_text)] AS counts"
    year_sql = f"coalesce(year({etl_sql.RELEASE_DATE})::VARCHAR, 'None')"
    exact = run_sql(
        tables,
        f"SELECT {year_sql} AS y, {counts_sql} FROM cards GROUP BY y UNION ALL SELECT 'all', {counts_sql} FROM cards",
    )
    estimates = {
        row[0]: list(row[1:])
        for row in exploration.distinct_counts_approx(spark, tables).collect()
    }
    assert len(estimates) == len(exact)
    for row in exact.to_pylist():
        assert estimates[row["y"]][0] == row["counts"][0]
        assert estimates[row["y"]] == pytest.approx(row["counts"], rel=0.03)


def test_batches_include_every_card_once_per_epoch(spark, tables):
    batch_rows = collect_rows(preparation.epoch_batches(spark, tables))
    card_orders = {}
    for epoch in (1, 2, 3):
        for split in ("train", "test"):
            assignments = sorted(
                (r["batch_no"], r["seat"], r["card_id"])
                for r in batch_rows
                if (r["epoch"], r["split"]) == (epoch, split)
            )
            card_ids = sorted(
                row["card_id"] for row in brute_force.matrix(tables, split)
            )
            assert [assignment[:2] for assignment in assignments] == [
                divmod(index, 32) for index in range(len(card_ids))
            ]
            card_orders[split, epoch] = [assignment[2] for assignment in assignments]
            assert (
                card_orders[split, epoch]
                if split == "test"
                else sorted(card_orders[split, epoch])
            ) == card_ids

    if train_size := len(card_orders["train", 1]):
        positions = [
            np.arange(train_size),
            *(np.argsort(card_orders["train", epoch]) for epoch in (1, 2, 3)),
        ]
        assert all(
            abs(np.corrcoef(pair)[0, 1]) < 4 / math.sqrt(train_size)
            for pair in combinations(positions, 2)
        )
    assert_same_rows(
        assign_batches(load_encoded_rows(spark, tables)[0].repartition(5), (1, 2, 3)),
        batch_rows,
    )
