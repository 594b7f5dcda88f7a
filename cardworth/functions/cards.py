"""Column expressions for parsing raw card fields. They never raise on malformed input, even in ANSI mode."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expm1,
    isnotnull,
    lit,
    log1p,
    octet_length,
    replace,
    when,
)

from cardworth.schema import MISSING_LABEL

# Spark's casts also accept 'NaN', '1f', ' 3' and '2020', so validate the format before casting.
_DECIMAL_PATTERN = r"\A[0-9.eE +-]++\z"
_DIGITS_PATTERN = r"\A[0-9]+\z"
_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def is_finite(number: Column | str) -> Column:
    """Return true for finite numbers, and false for null, NaN and positive or negative infinity."""
    # Spark treats NaN as greater than infinity, so this comparison excludes it too.
    return isnotnull(number) & (F.abs(number) < float("inf"))


def parse_price(text: Column | str = "prices.usd") -> Column:
    """Parse a finite decimal string as a double, returning null for any other input."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_digits(text: Column | str) -> Column:
    """Parse a string of ASCII digits as an int, returning null on overflow or any other input."""
    text = as_column(text)
    return when(text.rlike(_DIGITS_PATTERN), text.try_cast("int"))


def parse_digits_or_zero(text: Column | str) -> Column:
    """Parse a power or toughness value as an int, defaulting to 0 for ``*``, ``-1``, ``1.5``, null and the like."""
    return coalesce(parse_digits(text), lit(0))


def parse_date(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, returning null for any other input."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def days_since(text: Column | str, as_of: date) -> Column:
    """Return the number of days from a date string to ``as_of``, negative for dates after ``as_of``."""
    return datediff(lit(as_of), parse_date(text))


def count_mana_symbols(cost: Column | str, colour: str) -> Column:
    """Count one colour's symbols in a mana cost. Hybrid symbols such as ``{R/G}`` count for neither colour."""
    symbol = f"{{{colour}}}"
    # Drop one byte per occurrence and compare lengths, which is many times faster than counting by regex.
    shortened = replace(cost, lit(symbol), lit(symbol[1:]))
    return coalesce(octet_length(cost) - octet_length(shortened), lit(0))


def contains_flag(text: Column | str, substring: str) -> Column:
    """Return 1 if the text contains the substring (case-sensitive), and 0 if it does not or is null."""
    return when(as_column(text).contains(substring), 1).otherwise(0)


def category_label(text: Column | str) -> Column:
    """Replace null with ``MISSING_LABEL`` so that missing values form their own category."""
    return coalesce(text, lit(MISSING_LABEL))


def log_price(price: Column | str = "price_usd") -> Column:
    """Compute the training target, ln(1 + price), returning null for a missing or negative price."""
    return when(as_column(price) >= 0, log1p(price))


def log_price_to_usd(prediction: Column | str = "pred_log") -> Column:
    """Convert a predicted log price to USD. The result is not clamped, so it can be negative."""
    return expm1(prediction)
