"""UTC time arithmetic that does not depend on the session's time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteloom.functions.columns import ColumnOrName, as_column
from quoteloom.functions.numbers import floor_divide

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_ISO_LOCAL = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal for a datetime, or for a date at midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal for the given number of seconds."""
    return F.expr(f"INTERVAL '{seconds:d}' SECOND")


def epoch_micros(time: ColumnOrName) -> Column:
    """Convert ``time`` to microseconds since the Unix epoch."""
    return F.call_function(
        "div", as_column(time) - F.expr(_EPOCH), F.expr(_MICROSECOND)
    )


def epoch_millis(time: ColumnOrName) -> Column:
    """Convert ``time`` to milliseconds since the Unix epoch, rounding down."""
    return floor_divide(epoch_micros(time), MICROS_PER_MILLI)


def to_instant(time: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a timezone-aware timestamp, as watermarks require."""
    return F.timestamp_micros(epoch_micros(time))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * F.unix_micros(instant)


def day_of(time: ColumnOrName) -> Column:
    """Return the date part of ``time``."""
    return as_column(time).cast("date")


def start_of_day(time: ColumnOrName) -> Column:
    """Truncate ``time`` to midnight."""
    return day_of(time).cast("timestamp_ntz")


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss`` with optional fraction and offset to UTC; null if invalid."""
    text = as_column(text)
    with_offset = F.when(text.rlike(_ISO_LOCAL + _ISO_OFFSET + r"\z"), text).when(
        text.rlike(_ISO_LOCAL + r"\z"), F.concat(text, F.lit("Z"))
    )
    return from_instant(with_offset.try_cast("timestamp"))


def day_partition_values(day: date) -> dict[str, str]:
    """Return the zero-padded ``year``, ``month`` and ``day`` partition values for a date."""
    return {
        "year": f"{day.year:04d}",
        "month": f"{day.month:02d}",
        "day": f"{day.day:02d}",
    }


def day_partition_columns(time: ColumnOrName) -> dict[str, Column]:
    """Return column expressions equivalent to :func:`day_partition_values`."""
    day = day_of(time)
    patterns = {"year": "yyyy", "month": "MM", "day": "dd"}
    return {name: F.date_format(day, pattern) for name, pattern in patterns.items()}


def week_partition_values(day: date) -> dict[str, str]:
    """Return the calendar ``year`` and ISO ``week`` partition values for a date.

    A week that crosses a year boundary spans two partitions.
    """
    return {"year": f"{day.year:04d}", "week": f"{day.isocalendar().week:02d}"}


def week_partition_columns(day: ColumnOrName) -> dict[str, Column]:
    """Return column expressions equivalent to :func:`week_partition_values`."""
    return {
        "year": F.date_format(day, "yyyy"),
        "week": F.format_string("%02d", F.weekofyear(day)),
    }
