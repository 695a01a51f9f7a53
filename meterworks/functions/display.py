"""Number formatting for dashboards."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, format_number, lit, translate, when

NULL_PLACEHOLDER = "n/a"


def format_quantity(
    value: Column, unit: str, decimals: int = 0, signed: bool = False
) -> Column:
    """Format a number with fixed decimals, spaces as thousands separators and a unit, such as ``+1 250.0 GWh``."""
    digits = translate(format_number(value, decimals), ",", " ")
    sign = when(lit(signed) & (value >= 0), "+").otherwise("")
    return coalesce(concat(sign, digits, lit(unit)), lit(NULL_PLACEHOLDER))
