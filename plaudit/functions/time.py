"""Review timestamp helpers. Values are ``TIMESTAMP_NTZ``, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plaudit.functions.values import full_match

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

_PERIOD_SECONDS = 64 * 24 * 60 * 60


def parse_review_time(raw: Column, time_zone: str = "UTC") -> Column:
    """Parse epoch seconds (1 to 10 digits) to local time in ``time_zone``, or null if malformed.

    Fractional seconds are truncated, so a review never rounds up into the next second or year.
    """
    well_formed = full_match(raw, r"[0-9]{1,10}(?:\.[0-9]+)?")
    seconds = F.substring_index(well_formed, ".", 1).cast("long")
    return utc_to_local(F.expr(_EPOCH) + seconds.cast("interval second"), time_zone)


def utc_to_local(utc_time: Column, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``."""
    return (
        utc_time
        if time_zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_time)
    )


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a wall-clock timestamp to whole seconds since 1970-01-01 00:00:00."""
    return (timestamp - F.expr(_EPOCH)).cast("long")


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its calendar month."""
    return F.trunc(timestamp.cast("date"), "month")


def partition_period(timestamp_col: str) -> Column:
    """Return the index of a timestamp's 64-day period, the partition key for appended reviews."""
    return F.floor(to_epoch_seconds(F.col(timestamp_col)) / _PERIOD_SECONDS)
