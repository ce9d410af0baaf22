"""Date and time expressions, independent of the session time zone where it matters.

Times of day are BIGINT microseconds since midnight; wall-clock date-times are
TIMESTAMP_NTZ; instants are TIMESTAMP. Month and weekday names are full English
names in upper case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_DAY = 86_400_000_000
US_PER_HOUR = 3_600_000_000
US_PER_MINUTE = 60_000_000
US_PER_SECOND = 1_000_000
# Epoch seconds that a timestamp can hold, on either side of 1970.
MAX_EPOCH_S = 9_223_372_036_854


def usable_epoch(epoch_s: Column) -> Column:
    """The epoch-second value, or NULL where it is beyond all timestamps, as one stamped in microseconds is."""
    return F.when((epoch_s > -MAX_EPOCH_S) & (epoch_s < MAX_EPOCH_S), epoch_s)


def epoch_instant(epoch_s: Column) -> Column:
    return F.timestamp_seconds(usable_epoch(epoch_s))


def epoch_day(epoch_s: Column) -> Column:
    """UTC calendar date of an epoch-second value."""
    return F.date_from_unix_date(F.floor(usable_epoch(epoch_s) / F.lit(86400)).cast("int"))


def utc_date(instant: Column) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(US_PER_DAY)).cast("int"))


def epoch_hour_start(epoch_s: Column) -> Column:
    """The epoch-second value truncated to its UTC hour, as an instant."""
    return epoch_instant(epoch_s - F.pmod(epoch_s, F.lit(3600)))


# --- building dates and times from parts -------------------------------------------------

def make_date_or_null(y: Column, mo: Column, dd: Column) -> Column:
    """The proleptic Gregorian date y-mo-dd, NULL when a part is NULL or the date is not real."""
    return F.try_make_timestamp_ntz(y, mo, dd, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def time_of_day_us(h: Column, mi: Column, s: Column) -> Column:
    """Microseconds since midnight of h:mi:s, NULL unless 0<=h<=23, 0<=mi<=59, 0<=s<=59."""
    ok = h.between(0, 23) & mi.between(0, 59) & s.between(0, 59)
    return F.when(ok, (h.cast("long") * 3600 + mi.cast("long") * 60 + s.cast("long")) * F.lit(US_PER_SECOND))


def at_time_of_day(d: Column, tod_us: Column) -> Column:
    """Wall-clock date-time (TIMESTAMP_NTZ) of a date at a time of day."""
    return F.timestamp_add("MICROSECOND", tod_us, d.cast("timestamp_ntz"))


# --- calendar fields and anchors ----------------------------------------------------------

def month_name(d: Column) -> Column:
    return F.upper(F.date_format(d, "MMMM"))


def weekday_name(d: Column) -> Column:
    return F.upper(F.date_format(d, "EEEE"))


def year_length(d: Column) -> Column:
    return F.dayofyear(F.make_date(F.year(d), F.lit(12), F.lit(31)))


def month_length(d: Column) -> Column:
    return F.dayofmonth(F.last_day(d))


def previous_weekday(d: Column, day: str) -> Column:
    """Latest ``day`` (e.g. 'SUN') strictly before d."""
    return F.next_day(F.date_sub(d, 8), day)


# --- times of day (BIGINT microseconds since midnight) ------------------------------------

def shift_time_of_day(tod_us: Column, delta_us: int) -> Column:
    """Move a time of day, wrapping into [0, 24h)."""
    return F.pmod(tod_us + F.lit(delta_us), F.lit(US_PER_DAY))


# --- text renderings ------------------------------------------------------------------------

def iso_time(t: Column) -> Column:
    """'HH:mm:ss', plus '.' and the second's fraction without trailing zeros when non-zero."""
    return F.regexp_replace(F.date_format(t, "HH:mm:ss.SSSSSS"), r"\.?0+$", "")


# --- instants ------------------------------------------------------------------------------

def wall_clock_to_instant(local: Column, zone) -> Column:
    """Read a wall-clock date-time in a zone (name or offset, literal or column) as an instant.

    A wall time skipped by a daylight-saving change moves forward by the gap; a
    repeated wall time takes the earlier instant. Assumes the UTC session zone.
    """
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.to_utc_timestamp(local.cast("timestamp"), z)


def instant_to_wall_clock(instant: Column, zone: str) -> Column:
    """Wall-clock date-time of an instant in a zone, microseconds kept."""
    return F.from_utc_timestamp(instant, zone).cast("timestamp_ntz")
