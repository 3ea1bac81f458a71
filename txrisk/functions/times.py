"""UTC timestamp parsing, calendar fields and formatting, independent of the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[ T]\d{2}:\d{2}:\d{2}(\.\d++)?"
_ZONE_PATTERN = r"(Z| UTC|[+-]\d{2}:?\d{2})"


def parse_timestamp(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse already trimmed ISO text as a timestamp, or return null. The time zone defaults to UTC.

    `extra_formats` are fallback Spark datetime patterns with a time of day and no zone, tried in order.
    """
    text_with_zone = (
        F.when(text.rlike(_DATE_PATTERN + _TIME_PATTERN + _ZONE_PATTERN + r"\z"), text)
        .when(
            text.rlike(_DATE_PATTERN + _TIME_PATTERN + r"\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(text.rlike(_DATE_PATTERN + r"\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    fallbacks = [
        F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
        for pattern in extra_formats
    ]
    return F.coalesce(text_with_zone.try_cast("timestamp"), *fallbacks)


def periods_since_epoch(time: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp; negative before 1970."""
    micros = F.unix_micros(time)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(periods_since_epoch(time, MICROS_PER_DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.pmod(periods_since_epoch(time, MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        periods_since_epoch(time, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def utc_week_start(time: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    day = utc_date(time)
    return F.date_sub(day, F.weekday(day))


def is_in_dates(day: Column, dates: Sequence[date]) -> Column:
    """Return whether `day` is in `dates`, which must be sorted.

    Uses range predicates because a long `isin` list does not allow data skipping.
    """
    if not dates:
        return F.lit(False)
    if (dates[-1] - dates[0]).days < len(dates):
        return day.between(dates[0], dates[-1])
    return is_in_dates(day, dates[: len(dates) // 2]) | is_in_dates(
        day, dates[len(dates) // 2 :]
    )


def format_utc_timestamp(time: Column | str) -> Column:
    """Format a timestamp in UTC, like `2024-10-05 07:08:09`, with fractional seconds only if nonzero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(time), epoch).cast("string")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
