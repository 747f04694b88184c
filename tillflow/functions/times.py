"""Time expressions: strict ISO-8601 parsing, UTC wall clock, calendar buckets, batch labels.

All of them give the same result whatever the session time zone, because zones are always named.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or one space, hours and minutes, optional seconds with fraction, optional zone ('Z', '+hh:mm',
# '+hhmm' or '+hh', or with '-'), anchored with '\z' so a trailing line break does not pass.
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(:\d{2}(?:\.\d{1,9})?)?(Z|[+-]\d{2}(?::?\d{2})?)?\z"

# Batch labels sort in load order: the UTC ingestion time as yyyyMMdd_HHmmss.
LABEL_FORMAT = "yyyyMMdd_HHmmss"
ISO_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ssxxx"


def _part(text: Column, idx: int) -> Column:
    return F.regexp_extract(text, ISO_PATTERN, idx)


def iso_zone(text: Column) -> Column:
    """The written zone of ISO text ('Z', '+05:30', ...), or NULL when none is written or it doesn't parse."""
    z = _part(text, 7)
    return F.when(text.rlike(ISO_PATTERN) & (z != ""), z)


def offset_minutes(text: Column) -> Column:
    """The written UTC offset in minutes (0 for 'Z', negative west of UTC); NULL without a zone."""
    z = iso_zone(text)
    digits = F.regexp_replace(F.substring(z, 2, 10), ":", "")
    minutes = digits.substr(1, 2).cast("int") * 60 + F.rpad(digits, 4, "0").substr(3, 2).cast("int")
    return F.when(z == "Z", F.lit(0)).when(z.isNotNull(), F.when(z.startswith("-"), -minutes).otherwise(minutes))


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 text to a UTC instant; text without a zone is UTC; fractions kept to microseconds.

    NULL for NULL text and for text that does not parse (wrong shape or an impossible date). One
    regular expression checks the shape; Spark's own timestamp parser does the rest. It gets the parts
    that were left out: 'Z' without a zone, so the session time zone never applies, and ':00'.
    """
    zoned = F.when(_part(text, 7) == "", F.concat(text, F.lit("Z"))).otherwise(text)
    timed = F.regexp_replace(zoned, r"([T ]\d{2}:\d{2})(?=[Z+-])", "$1:00")
    short = F.regexp_replace(timed, r"([+-]\d{2})$", "$1:00")
    usual = F.when(text.rlike(r"(Z|[+-]\d{2}:?\d{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    is_usual = text.rlike(r":\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$")
    return F.when(text.rlike(ISO_PATTERN), F.when(is_usual, usual).otherwise(short).try_cast("timestamp"))


def utc_wall_clock(ts: Column) -> Column:
    """A UTC instant as the wall-clock (timestamp_ntz) time it shows in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def wall_clock_date(ntz: Column) -> Column:
    """The calendar date of a wall-clock time."""
    return F.to_date(ntz)


def wall_clock_day(ntz: Column) -> Column:
    """Midnight of the wall-clock time's date, as timestamp_ntz."""
    return F.to_date(ntz).cast("timestamp_ntz")


def wall_clock_hour(ntz: Column) -> Column:
    """Start of the wall-clock hour, as timestamp_ntz."""
    return F.make_timestamp_ntz(F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.lit(0), F.lit(0))


def month_start(ntz: Column) -> Column:
    """First day of the wall-clock time's calendar month, as a date."""
    return F.trunc(F.to_date(ntz), "month")


def whole_seconds(ts: Column) -> Column:
    """A UTC instant truncated to whole seconds."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(1_000_000)))


def batch_label(ts: Column) -> Column:
    """The sortable label of an ingestion time: yyyyMMdd_HHmmss of its UTC wall clock."""
    return F.date_format(utc_wall_clock(ts), LABEL_FORMAT)
