"""Arithmetic with explicit rules for missing values and zero denominators."""

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, try_divide, when

# Added to a possibly zero denominator when a very large ratio is the intended signal.
EPSILON = 1e-6


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through."""
    return col(value) if isinstance(value, str) else value


def named(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression by its key, ready for ``select`` or ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]


def is_finite(value: Column | str) -> Column:
    """Return false for NaN or infinite values and null for null. Spark orders NaN above infinity."""
    return F.abs(column(value).cast("double")) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), column(value))


def finite_or_zero(value: Column | str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return finite_or_null(value).otherwise(0)


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clip to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def smoothed_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide with ``EPSILON`` added to the denominator, so that a zero denominator gives a very large ratio."""
    return try_divide(numerator, column(denominator) + EPSILON)


def relative_change(value: Column | str, base: Column | str) -> Column:
    """Return the change from ``base`` to ``value`` as a fraction of ``base``."""
    return smoothed_ratio(column(value) - column(base), base)


def total(terms: Iterable[Column | str]) -> Column:
    """Return the row-wise sum, or null if any term is null."""
    return reduce(operator.add, map(column, terms))


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the row-wise weighted sum of the named columns, or null if any of them is null."""
    return total(col(name) * float(weight) for name, weight in weights.items())


def logistic(log_odds: Column | str) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-column(log_odds)))
