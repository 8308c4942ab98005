"""Date and timestamp helpers. Shop timestamps are naive, so nothing here depends on the session time zone."""

from __future__ import annotations

import re
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, regexp_replace, trim

TimestampLike = datetime | date | str

# Supported formats: 2018-03-01, 2018-3-1 and 3/1/2018, with an optional time and optional # delimiters.
_YEAR_FIRST = "(?!0000)([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
_MONTH_FIRST = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
_TIME = "(?:[ T]((?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:[.][0-9]{1,6})?)?))?"
_HASH_DELIMITED = "^#(.*)#$"


def to_moment(value: TimestampLike) -> datetime:
    """Parse a job parameter as a naive datetime. Dates map to midnight; invalid values raise ``ValueError``."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError(
                f"give {value} on the shop's own clock, without a time zone"
            )
        return value
    if isinstance(value, date):
        return datetime.combine(value, time.min)
    text = re.sub(_HASH_DELIMITED, r"\1", str(value).strip())
    match = re.fullmatch(
        _YEAR_FIRST + _TIME, re.sub(f"^{_MONTH_FIRST}\\b", r"\3-\1-\2", text)
    )
    if match is None:
        raise ValueError(
            f"cannot read {value!r} as a date; write 2018-03-01 or 3/1/2018"
        )
    try:
        parsed_date = date(int(match[1]), int(match[2]), int(match[3]))
    except ValueError as error:
        raise ValueError(f"cannot read {value!r} as a date: {error}") from None
    return datetime.combine(parsed_date, time.fromisoformat(match[4] or "00:00"))


def coerce_date(value: TimestampLike) -> date:
    return to_moment(value).date()


def timestamp_literal(value: TimestampLike) -> Column:
    """Convert a parameter to a ``timestamp_ntz`` literal, which supports predicate pushdown."""
    return lit(to_moment(value).isoformat()).cast("timestamp_ntz")


def days_before(value: TimestampLike, days: float) -> datetime:
    """Subtract ``days`` 24-hour periods from ``value``."""
    return to_moment(value) - timedelta(days=days)


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a date in any supported format, returning null if it is invalid."""
    stripped = regexp_replace(trim(text), _HASH_DELIMITED, "$1")
    year_first = regexp_replace(stripped, f"^{_MONTH_FIRST}\\b", "$3-$1-$2")
    return regexp_extract(year_first, f"^({_YEAR_FIRST}){_TIME}\\z", 1).try_cast("date")


def descending_timestamp_key(timestamp: Column) -> Column:
    """Return a sort key that puts the latest timestamp first when sorted ascending."""
    return timestamp_literal(date(1970, 1, 1)) - timestamp
