"""Date parsing and calendar attributes, independent of time zone and locale."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_ISO_DATE_PATTERN = r"\A\s*+((?!0000)\d{4}-\d{2}-\d{2})(?:[ T]|\s*+\z)"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?\z"
)


def parse_date(text: Column, default: date | None = None) -> Column:
    """Parse a YYYY-MM-DD date, ignoring any time component. Invalid input returns ``default``."""
    parsed_date = F.nullif(
        F.regexp_extract(text, _ISO_DATE_PATTERN, 1), F.lit("")
    ).try_cast("date")
    return parsed_date if default is None else F.coalesce(parsed_date, F.lit(default))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp without a time zone. Any other input returns null."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return the time dimension attributes, keyed by column name."""
    weekday = F.weekday(date_col)
    return {
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
        "day_name": F.lit(list(DAY_NAMES))[weekday],
        "is_weekend": weekday >= DAY_NAMES.index("Saturday"),
    }
