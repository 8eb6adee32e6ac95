"""Zone-free times and instants, converted through UTC whatever the session's time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(instant: Column | str) -> Column:
    """The zone-free time that a UTC clock shows at an instant."""
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_instant(c: Column | str) -> Column:
    """The instant at which a UTC clock shows a zone-free time."""
    second = F.date_part(F.lit("SECOND"), c)
    return F.make_timestamp_ltz(F.year(c), F.month(c), F.day(c), F.hour(c), F.minute(c), second, F.lit("UTC"))


def hour_number(ts: Column | str) -> Column:
    """Clock hours since 1970 of a zone-free timestamp, the same in every session time zone."""
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)


def hour_start(number: Column | str) -> Column:
    """The zone-free timestamp at which an hour given by :func:`hour_number` starts."""
    number = F.col(number) if isinstance(number, str) else number
    day = F.date_from_unix_date(F.floor(number / 24).cast("int")).cast("timestamp_ntz")
    return day + F.make_dt_interval(hours=F.pmod(number, F.lit(24)).cast("int"))
