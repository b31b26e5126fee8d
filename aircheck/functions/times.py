"""UTC date/time arithmetic and ISO-8601 parsing and formatting.

Everything is computed from the epoch, so results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z, the range an ISO-8601 string can represent.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799

_ISO_WITH_OFFSET = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
_ISO_WITHOUT_OFFSET = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?\z"


def _floor_micros(time: Column | str, step_micros: int) -> Column:
    micros = F.unix_micros(time)
    return micros - F.pmod(micros, F.lit(step_micros))


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round ``time`` down to the start of its epoch-aligned period of length ``seconds``."""
    return F.timestamp_micros(_floor_micros(time, seconds * MICROS_PER_SECOND))


def truncate_to_millis(time: Column | str) -> Column:
    """Truncate ``time`` to millisecond precision."""
    return F.timestamp_millis(F.unix_millis(time))


def period_number(time: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` between the epoch and ``time``."""
    return F.floor(F.unix_seconds(time) / seconds)


def period_start(number: Column, seconds: int) -> Column:
    """Return the start timestamp of a period numbered by :func:`period_number`."""
    return F.timestamp_seconds(number * seconds)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def is_weekend(time: Column | str) -> Column:
    """Return whether the UTC date is a Saturday or a Sunday."""
    return F.weekday(utc_date(time)) >= 5


def minute_of_day(time: Column | str) -> Column:
    """Return the number of whole minutes since UTC midnight."""
    return F.pmod(period_number(time, MINUTE), F.lit(DAY // MINUTE)).cast("int")


def hour_of_day(time: Column | str) -> Column:
    """Return the number of whole hours since UTC midnight."""
    return F.pmod(period_number(time, HOUR), F.lit(DAY // HOUR)).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * MICROS_PER_SECOND)


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside the years 1 to 9999."""
    return F.when(
        seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        F.timestamp_seconds(seconds),
    )


def to_iso(time: Column | str) -> Column:
    """Format a timestamp in UTC, e.g. ``2026-03-18T09:05:00+00:00``, with six fractional digits if non-zero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    datetime_str = F.timestamp_add("SECOND", F.unix_seconds(time), epoch).cast("string")
    micros = F.pmod(F.unix_micros(time), F.lit(MICROS_PER_SECOND))
    fraction = F.when(micros == 0, "").otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )
    return F.concat(
        F.replace(datetime_str, F.lit(" "), F.lit("T")), fraction, F.lit("+00:00")
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Invalid input returns null."""
    with_offset = F.when(text.rlike(_ISO_WITH_OFFSET), text).when(
        text.rlike(_ISO_WITHOUT_OFFSET), F.concat(text, F.lit("Z"))
    )
    return with_offset.try_cast("timestamp")
