"""Parsing and conversion of energy values, and heating degree days."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, expr, greatest, lit, trim, when

from meterworks.domain import HEATING_BASE_CELSIUS
from meterworks.functions.stats import safe_divide
from meterworks.schemas import TOTAL_KWH

KWH_PER_MWH = 1_000
KWH_PER_GWH = 1_000_000

# Raw values at or above this limit are transmission errors rather than measurements.
IMPLAUSIBLE_KWH = 1e12

# Wide enough for any plausible value. Casting to this type rounds half up to the stored two decimal places.
KWH_DECIMAL_TYPE = "decimal(15,2)"

_PLAIN_DECIMAL_PATTERN = r"\A[0-9]{1,12}+\.[0-9]++\z"
_NUMBER_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"
_NEGATIVE_PATTERN = r"\A *-[0.]*[1-9]"
_LEADING_NINE_PATTERN = r"\A *\+?[0.]*9"


def is_negative_number_sql(column: str) -> str:
    """Build a SQL predicate that checks whether a raw string is a negative number. ``-0.00`` does not match."""
    return f"contains({column}, '-') AND {column} RLIKE r'{_NEGATIVE_PATTERN}' AND {column} RLIKE r'{_NUMBER_PATTERN}'"


def valid_kwh_text(column: str) -> Column:
    """Return the trimmed kWh string if it is a plausible number, otherwise null.

    Only ASCII digits with an optional sign, decimal point and exponent are valid; Spark's casts would
    also accept ``NaN``, ``inf`` and ``1d``. The result stays a string so that callers can cast it to their
    target type without double rounding.
    """
    text = col(column)
    value = text.try_cast("double")
    # A value just below the limit (999...) rounds up to the limit when cast to double.
    is_plausible = (value < IMPLAUSIBLE_KWH) | (
        (value == IMPLAUSIBLE_KWH) & text.rlike(_LEADING_NINE_PATTERN)
    )
    return (
        when(text.rlike(_PLAIN_DECIMAL_PATTERN), text)
        .when(~text.rlike(_NUMBER_PATTERN) | expr(is_negative_number_sql(column)), None)
        .when(value == 0, "0")  # No decimal type can parse a zero such as 0e999.
        .when(is_plausible, trim(text))
    )


def to_hundredths(kwh: Column) -> Column:
    """Convert stored kWh to integer hundredths, which sum exactly and faster than decimals."""
    return (kwh * 100).cast("bigint")


def total_kwh(kwh: Column | str = "kwh") -> Column:
    """Return the exact sum of the stored kWh values in a group, or 0 if there are none."""
    return coalesce(F.sum(kwh), lit(0)).cast(TOTAL_KWH)


def to_mwh(kwh: Column) -> Column:
    """Convert an exact kWh value to MWh as a double."""
    return safe_divide(kwh, lit(KWH_PER_MWH))


def to_gwh(kwh: Column) -> Column:
    """Convert an exact kWh value to GWh as a double."""
    return safe_divide(kwh, lit(KWH_PER_GWH))


def heating_degree_days(temp_mean: Column, base: int = HEATING_BASE_CELSIUS) -> Column:
    """Return ``max(0, base - temp_mean)`` rounded half to even to one decimal, or 0 if the temperature is null."""
    return bround(greatest(lit(0), base - temp_mean), 1)
