"""Local date and time parsing, and calendar attributes. No time zone conversion is applied."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    month,
    regexp_extract,
    trunc,
    weekday,
    when,
    year,
)

YEAR_FIRST_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d)?)?\z"
DAY_FIRST_PATTERN = r"^\d\d-\d\d-(?!0000)\d{4}\z"
TIME_OF_DAY_PATTERN = r"^([01]?\d|2[0-3]):([0-5]\d)\z"

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def to_local_timestamp(text: Column) -> Column:
    """Parse ``dd-MM-yyyy``, or ``yyyy-MM-dd`` with an optional time, as ``timestamp_ntz``.

    The time follows a space or a ``T`` and may include seconds. Other formats and invalid dates
    or times return null.
    """
    reordered = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    iso_text = when(text.rlike(YEAR_FIRST_PATTERN), text).when(
        text.rlike(DAY_FIRST_PATTERN), reordered
    )
    return iso_text.try_cast("timestamp_ntz")


def to_local_date(text: Column) -> Column:
    """Parse a date from any format that :func:`to_local_timestamp` accepts."""
    return to_local_timestamp(text).cast("date")


def minute_of_day(text: Column | str) -> Column:
    """Parse ``H:mm`` or ``HH:mm`` (up to 23:59) as minutes after midnight, or null if invalid."""
    hour, minute = (
        regexp_extract(text, TIME_OF_DAY_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return hour * 60 + minute


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def weekday_no(day: Column | str) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def day_name(day: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return lit(list(DAY_NAMES))[weekday(day)]


def is_weekend(day: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (weekday_no(day) >= 6).cast("int")


def date_parts(day: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes, keyed by column name."""
    return {
        "dia_semana": day_name(day),
        "mes": month(day).cast("bigint"),
        "ano": year(day).cast("bigint"),
        "is_fim_de_semana": is_weekend(day),
    }


def get_history_date_range(
    start_year: int, end_year: int, today: date
) -> tuple[date, date]:
    """Return the inclusive date range for an archive request: full years, capped at yesterday."""
    is_year_incomplete = end_year >= today.year
    end_date = (
        today - timedelta(days=1) if is_year_incomplete else date(end_year, 12, 31)
    )
    return date(start_year, 1, 1), end_date
