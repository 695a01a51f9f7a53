"""Calendar attributes of dates and wall-clock timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    extract,
    floor,
    format_string,
    hour,
    lit,
    make_dt_interval,
    minute,
    month,
    trunc,
    weekday,
    year,
)

from meterworks.domain import SEASONS

SATURDAY = 5


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def year_month(day: Column | str) -> Column:
    """Return the month as a sortable YYYYMM integer, such as 202503."""
    return year(day) * 100 + month(day)


def month_label(month_no: Column | str) -> Column:
    """Format the month number as a zero-padded string, ``01`` to ``12``."""
    return format_string("%02d", month_no)


def is_weekend(day: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return weekday(day) >= SATURDAY


def season(day: Column | str) -> Column:
    """Return the three-month meteorological season, where winter is December to February."""
    return lit(list(SEASONS))[floor(month(day) % 12 / 3)]


def hour_start(local_time: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` would convert through the session time zone and shift times in the daylight saving gap.
    """
    midnight = local_time.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(local_time))


def fraction_of_hour(local_time: Column) -> Column:
    """Return the elapsed fraction of the hour, in the range [0, 1)."""
    seconds = minute(local_time) * 60 + extract(lit("SECOND"), local_time).cast(
        "double"
    )
    return seconds / 3600
