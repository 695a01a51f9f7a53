"""Means, ratios and linear fits that return null when undefined, instead of an error or floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, covar_pop, sqrt, try_divide, var_pop, when

# Scales values with up to three decimal places, the maximum in any table, to integers.
_INTEGER_SCALE = 1000


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two exact numeric values, returning a double, or null if the denominator is 0.

    Both are scaled to integers first, so only the division rounds. Equal fractions therefore give the
    same double, which ranking ties and checks for constant series rely on.
    """
    return try_divide(
        (numerator * _INTEGER_SCALE).cast("double"),
        (denominator * _INTEGER_SCALE).cast("double"),
    )


def mean(column: Column | str) -> Column:
    """Return the group mean of a decimal column in full double precision, avoiding the rounding of ``avg``."""
    return safe_divide(F.sum(column), count(column))


def is_non_constant(value: Column) -> Column:
    """Return whether a group has at least two distinct values. A constant's computed variance is not reliably zero."""
    return F.min(value) < F.max(value)


def _null_if_unpaired(value: Column, other: Column) -> Column:
    return when(other.isNotNull(), value.cast("double"))


def correlation(y: Column, x: Column) -> Column:
    """Return the Pearson correlation of a group's non-null pairs, or null if either column is constant."""
    y, x = _null_if_unpaired(y, x), _null_if_unpaired(x, y)
    return when(
        is_non_constant(x) & is_non_constant(y),
        try_divide(covar_pop(y, x), sqrt(var_pop(y) * var_pop(x))),
    )


def regression_slope(y: Column, x: Column) -> Column:
    """Return a group's least-squares slope of ``y`` on ``x``: null if x is constant, 0 if only y is constant."""
    y, x = _null_if_unpaired(y, x), _null_if_unpaired(x, y)
    return when(
        is_non_constant(x),
        when(is_non_constant(y), try_divide(covar_pop(y, x), var_pop(x))).otherwise(
            0.0
        ),
    )
