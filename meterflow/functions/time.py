"""Time arithmetic on epoch seconds.

Stored times are epoch seconds held as doubles.  Every function here gives the
same answer whatever the session time zone is: instants are built from epoch
offsets, and local calendar fields go through ``TIMESTAMP_NTZ`` values with an
explicit zone, never through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(t: Column | str, width: int) -> Column:
    """Start of the epoch-aligned bucket of ``width`` seconds holding ``t``.

    Fractional seconds round down; null stays null.
    """
    return (F.floor(_col(t) / F.lit(float(width))) * F.lit(width)).cast("double")


def epoch_to_timestamp(t: Column | str) -> Column:
    """The instant ``t`` seconds after the epoch, kept to the microsecond."""
    return F.timestamp_seconds(_col(t))


def utc_day(t: Column | str) -> Column:
    """The UTC calendar date of epoch seconds ``t``."""
    return F.date_from_unix_date(F.floor(_col(t) / F.lit(86400.0)).cast("int"))


def local_wall_clock(seconds: Column | str, zone: str) -> Column:
    """Whole epoch seconds as the wall-clock time in ``zone`` (TIMESTAMP_NTZ)."""
    secs = F.floor(_col(seconds)).cast("bigint")
    utc = F.timestamp_add("SECOND", secs, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def civil_fields(seconds: Column | str, zone: str) -> list[Column]:
    """Year, month (1-12), day, hour, minute and second of ``seconds`` in ``zone``."""
    wall = local_wall_clock(seconds, zone)
    return [
        F.year(wall).alias("year"),
        F.month(wall).alias("month"),
        F.dayofmonth(wall).alias("day"),
        F.hour(wall).alias("hour"),
        F.minute(wall).alias("minute"),
        F.second(wall).alias("second"),
    ]


def civil_to_epoch(year, month, day, hour, minute, second, zone: str) -> Column:
    """Calendar fields read in ``zone`` as whole epoch seconds (double).

    Invalid dates (a 31 April, a 25th hour) raise rather than roll over or
    turn null, whatever the session's ANSI setting; null fields give null.
    """
    parts = [_col(c) for c in (year, month, day, hour, minute, second)]
    ts = F.try_make_timestamp(*parts, F.lit(zone))
    given = parts[0].isNotNull()
    for p in parts[1:]:
        given = given & p.isNotNull()
    checked = F.when(ts.isNull() & given, F.raise_error(F.lit("invalid calendar date or time"))).otherwise(ts)
    return F.unix_seconds(checked.cast("timestamp")).cast("double")


def epoch_to_text(seconds: Column | str, zone: str) -> Column:
    """Readable 'YYYY-MM-DD HH:MM:SS' label of whole epoch seconds in ``zone``."""
    # A TIMESTAMP_NTZ with no fraction prints as exactly this text, and the cast
    # never consults the session zone (date_format would).
    return local_wall_clock(seconds, zone).cast("string")


def arrival_epoch(ts: Column | str) -> Column:
    """A timestamp as epoch seconds, whole milliseconds kept, microseconds dropped."""
    return (F.unix_millis(_col(ts)) / F.lit(1000.0)).cast("double")
