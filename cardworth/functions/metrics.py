"""Regression metrics over rows with an actual ``price_usd`` and a predicted log price ``pred_log``.

The aggregates accept an optional filter condition, so several subsets can be evaluated in one pass. A metric
is null when no rows match.
"""

import math
import sys
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    stddev_samp,
    when,
)

from cardworth.functions.cards import log_price_to_usd, is_finite


class PriceBand(NamedTuple):
    """A range of actual prices with inclusive bounds."""

    name: str
    low: float
    high: float

    def holds(self) -> Column:
        """Return a condition that is true when ``price_usd`` falls within the band."""
        return col("price_usd").between(self.low, self.high)


# Market tiers: under $1, $1 to $50, and over $100. Prices between the last two are in no band.
PRICE_BANDS = (
    PriceBand("bulk", -math.inf, math.nextafter(1, 0)),
    PriceBand("mid", 1, 50),
    PriceBand("high_end", math.nextafter(100, math.inf), math.inf),
)


def is_valid_prediction() -> Column:
    """Check that a row has a finite prediction and a finite, non-negative price."""
    return is_finite("pred_log") & is_finite("price_usd") & (col("price_usd") >= 0)


def log_error() -> Column:
    """Compute the signed per-row error in log space."""
    return col("pred_log") - log1p("price_usd")


def percentage_error() -> Column:
    """Compute the absolute USD error as a fraction of the price. A zero price gives a very large value, not null."""
    return F.abs(col("price_usd") - log_price_to_usd()) / greatest(
        F.abs("price_usd"), lit(sys.float_info.epsilon)
    )


def rmse(condition: Column | None = None) -> Column:
    """Compute the root mean squared error in USD."""
    return sqrt(
        _conditional_mean((col("price_usd") - log_price_to_usd()) ** 2, condition)
    )


def mape(condition: Column | None = None) -> Column:
    """Compute the mean absolute percentage error, as a fraction."""
    return _conditional_mean(percentage_error(), condition)


def msle(condition: Column | None = None) -> Column:
    """Compute the mean squared logarithmic error, which is the training loss for every model."""
    return _conditional_mean(log_error() ** 2, condition)


def metric_aggregates(bands: tuple[PriceBand, ...] = PRICE_BANDS) -> list[Column]:
    """Return the aliased aggregate expressions used to compare models."""
    mape_by_band = [mape(band.holds()).alias(f"mape_{band.name}") for band in bands]
    return [
        rmse().alias("rmse"),
        mape().alias("mape"),
        *mape_by_band,
        msle().alias("msle"),
    ]


def price_statistics() -> list[Column]:
    """Return aliased aggregate expressions for the summary statistics of ``price_usd``."""
    return [
        avg("price_usd").alias("price_mean"),
        stddev_samp("price_usd").alias("price_stddev"),
        F.min("price_usd").alias("price_min"),
        F.max("price_usd").alias("price_max"),
    ]


def equal_width_bucket(
    value: Column, low: Column, high: Column, n_buckets: int
) -> Column:
    """Return the zero-based bucket index of a value between ``low`` and ``high``, or 0 if the bounds are equal."""
    bucket_index = least(
        floor(n_buckets * (value - low) / (high - low)), lit(n_buckets - 1)
    )
    return when(high > low, bucket_index).otherwise(0).cast("int")


def _conditional_mean(value: Column, condition: Column | None) -> Column:
    return avg(value if condition is None else when(condition, value))
