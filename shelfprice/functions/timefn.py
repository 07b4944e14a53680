"""Time conversions that do not depend on the session time zone.

Observation times are instants.  Their UTC date and ISO-8601 text are built
from epoch seconds, so a session configured for another zone still writes
the same dates and texts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time text: date, 'T' (or a space), time with optional
# fraction, optional 'Z' or numeric offset.
ISO_DATETIME_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
                        r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$")


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text to a timestamp, offset applied; anything else gives NULL."""
    return F.when(text.rlike(ISO_DATETIME_PATTERN), text.try_cast("timestamp"))


def as_instant(col: Column, is_text: bool) -> Column:
    return parse_iso_instant(col) if is_text else col


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def to_second(ts: Column) -> Column:
    """The instant cut to the whole second (fraction dropped)."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(1_000_000)))


def iso_utc_text(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS+00:00' for the instant's whole second in UTC."""
    secs = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    day_secs = F.pmod(secs, F.lit(86_400))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    return F.when(ts.isNotNull(), F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("T"),
        two(F.floor(day_secs / 3600)), F.lit(":"),
        two(F.floor(F.pmod(day_secs, F.lit(3600)) / 60)), F.lit(":"),
        two(F.pmod(day_secs, F.lit(60))), F.lit("+00:00")))


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")
