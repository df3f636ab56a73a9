"""Numeric helpers that handle non-finite values, division by zero and empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide


def is_finite(value: Column | str) -> Column:
    """Return true for finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < float("inf")


def safe_divide(
    numerator: Column | str, denominator: Column | str, when_empty: float = 0.0
) -> Column:
    """Return `numerator / denominator`, or `when_empty` if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(when_empty))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))
