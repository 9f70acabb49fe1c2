"""Expressions for calendar dimensions, independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    find_in_set,
    hour,
    lit,
    make_dt_interval,
    substring,
    timestamp_diff,
    trunc,
    when,
)

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_DATE_TEXT_PATTERN = (
    rf"\A[A-Z][a-z]{{2}} (?:{'|'.join(MONTH_NAMES)}) [0-9]{{2}} "
    r"[0-9]{2}:[0-9]{2}:[0-9]{2} [A-Z]{3,5} (?!0000)[0-9]{4}\z"
)


def parse_date_text(text: Column) -> Column:
    """Parse the date from a string like ``Tue Mar 05 00:00:00 EST 2024``.

    Weekday, time and time zone are ignored. Returns null for other formats and invalid dates.
    """
    month = find_in_set(substring(text, 5, 3), lit(",".join(MONTH_NAMES)))
    iso = concat_ws(
        "-", substring(text, -4, 4), month.cast("string"), substring(text, 9, 2)
    )
    return when(text.rlike(_DATE_TEXT_PATTERN), iso.try_cast("date"))


def month_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def months_since(start_date: datetime.date, end_date: Column) -> Column:
    """Count calendar months from the month of ``start_date`` to the month of ``end_date``."""
    return timestamp_diff(
        "MONTH",
        lit(start_date.replace(day=1)).cast("timestamp_ntz"),
        month_start(end_date).cast("timestamp_ntz"),
    ).cast("int")


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` would convert through the session time zone and shift hours in a DST gap.
    """
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))
