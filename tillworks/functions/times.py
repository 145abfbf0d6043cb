"""Sale timestamp parsing and UTC date arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.schemas import TIMESTAMP

# Sale timestamp formats used by the CSV exports and the topic messages.
EXPORT_TIME_FORMAT = "M/d/yyyy H:mm"
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE

# Spark's parsers accept more than the formats above, so validate with a regex first.
_EXPORT_TIME_PATTERN = r"^\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d\z"
_MESSAGE_TIME_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(?:Z|[+-]\d\d:\d\d)\z"
)


def export_time(text: Column) -> Column:
    """Parse a timestamp from a CSV export as UTC; null if invalid."""
    parsed = F.try_to_timestamp(
        F.concat(text, F.lit("Z")), F.lit(f"{EXPORT_TIME_FORMAT}X")
    )
    return F.when(text.rlike(_EXPORT_TIME_PATTERN), parsed)


def message_time(text: Column) -> Column:
    """Parse a timestamp from a message or stored document; null if invalid."""
    return F.when(text.rlike(_MESSAGE_TIME_PATTERN), text.try_cast(TIMESTAMP))


def timestamp_literal(micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, avoiding any time zone conversion."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def time_bucket(time: Column, bucket_micros: int) -> Column:
    """Return the index of the ``bucket_micros``-wide bucket containing ``time``, from the epoch."""
    epoch_micros = F.unix_micros(time)
    return F.call_function(
        "div",
        epoch_micros - F.pmod(epoch_micros, F.lit(bucket_micros)),
        F.lit(bucket_micros),
    )


def utc_day(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    seconds_per_day = MICROS_PER_DAY // MICROS_PER_SECOND
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / seconds_per_day).cast("int")
    )


def utc_month(time: Column) -> Column:
    """Return the first day of a timestamp's UTC month. Group by this, then format the result."""
    return F.trunc(utc_day(time), "month")


def format_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring_index(date.cast("string"), "-", 2)


def month_range(start: Column, end: Column) -> Column:
    """Return an array of the months in ``[start, end)``. ``end`` must be a later month."""
    month_offsets = F.sequence(F.lit(0), F.months_between(end, start).cast("int") - 1)
    return F.transform(month_offsets, lambda offset: F.add_months(start, offset))


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour periods rather than calendar days, so 47 hours counts as 1."""
    return F.call_function("div", micros_between(start, end), F.lit(MICROS_PER_DAY))
