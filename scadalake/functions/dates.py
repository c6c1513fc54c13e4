"""Calendar keys of readings.

A reading's timestamp is free text written by the logger. Its event date is
read from the leading ``yyyy-MM-dd`` only (month and day may have one digit),
after trimming white space; the date must be followed by nothing, a space or
``T``, and whatever follows (time of day, ``Z``, an offset) is ignored. A bare
``yyyy`` or ``yyyy-MM`` means the first day of that year or month. Anything
else -- an impossible date, ``dd/MM/yyyy``, ``N/A`` -- has no date.

The expressions are Spark built-ins, so they stay inside whole-stage code
generation, and they do not depend on the session's time zone or ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scadalake.config import TIMESTAMP

# Leading date shapes accepted as an event date: yyyy, yyyy-M[M], yyyy-M[M]-d[d]
# followed by the end of the text, a space or 'T' (white space around the text
# is allowed).
DATE_PREFIX_PATTERN = r"^\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T]|\s*$)|\s*$)|\s*$)"

# Wall-clock time after the date: ' ' or 'T', then HH:mm:ss.
CLOCK_PATTERN = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})"

# The date and wall-clock time themselves.
WALL_CLOCK_PATTERN = r"^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2})"

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text with white space removed at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def event_date(c=TIMESTAMP) -> Column:
    """The calendar date a timestamp text names, or NULL when it names none."""
    text = _col(c)
    # The pattern guards the shape; the cast trims white space, checks the
    # calendar (30 February and month 0 give NULL) and ignores everything
    # after the date.
    return F.when(text.rlike(DATE_PREFIX_PATTERN), text.try_cast("date"))


def date_key(c=TIMESTAMP) -> Column:
    """``yyyyMMdd`` text of the event date, NULL when there is none."""
    return format_date_key(event_date(c))


def format_date_key(d: Column) -> Column:
    """``yyyyMMdd`` text of a date column (the pattern guarantees 4-digit years)."""
    return F.replace(d.cast("string"), F.lit("-"), F.lit(""))


def seconds_of_day(c=TIMESTAMP) -> Column:
    """Seconds since midnight of the wall-clock time written after the date
    (offsets ignored); NULL when the text holds no valid time of day."""
    text = _col(c)
    hour, minute, second = [F.regexp_extract(text, CLOCK_PATTERN, i).try_cast("int") for i in (1, 2, 3)]
    valid = (hour < 24) & (minute < 60) & (second < 60)
    return F.when(valid, hour * 3600 + minute * 60 + second)


def wall_clock(c=TIMESTAMP) -> Column:
    """Date and time of day that a timestamp text names, as seconds since 1970
    with the clock read as UTC; NULL when either is missing.

    One pattern and one cast: readings are many, and matching takes most of the time.
    """
    written = F.regexp_extract(_col(c), WALL_CLOCK_PATTERN, 1)
    return F.unix_seconds(F.concat(written, F.lit("Z")).try_cast("timestamp"))


def unix_day(ts) -> Column:
    """Days since 1970-01-01 of an instant, counted in UTC."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")


def load_date(ts="load_ts") -> Column:
    """The UTC calendar date of a load instant, whatever the session time zone."""
    return F.date_from_unix_date(unix_day(ts))
