"""Strict, ANSI-safe parsing of raw CSV text into typed values.

Landing files arrive as text with padding, placeholders (`n/a`, `-`, `NA`) and
odd time formats. Each parser is a single built-in expression (a regular
expression gate followed by ``try_cast``), so it stays inside whole-stage code
generation, never raises under ANSI mode and gives NULL for anything it does
not recognise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters removed around a value before it is parsed.
BLANKS = " \t\r\n"

# Decimal number with optional sign, point and exponent ('1e2', '-.5', '3.').
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Whole number with optional sign.
WHOLE_PATTERN = r"^[+-]?\d+$"

# YYYY-MM-DD HH:MM:SS; the calendar check is left to the cast.
FULL_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# YYYY[-MM[-DD[( |T)HH:MM[:SS[.fraction]]]]]; the calendar check is left to the cast.
TIMESTAMP_PATTERN = r"^\d{4}(-\d{2}(-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?)?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """'' becomes NULL, as a header-named CSV read gives it; other text is kept exactly."""
    c = _col(c)
    return F.when(c != "", c)


def trimmed(c: Column | str) -> Column:
    return F.btrim(_col(c), F.lit(BLANKS))


def parse_number(c: Column | str) -> Column:
    """Decimal value of a number text after trimming blanks, else NULL."""
    t = trimmed(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_whole(c: Column | str) -> Column:
    """32-bit whole number after trimming blanks (' 48' is 48), else NULL."""
    t = trimmed(c)
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("int"))


def parse_timestamp(c: Column | str) -> Column:
    """Zone-free timestamp of a YYYY[-MM[-DD[( |T)HH:MM[:SS[.f]]]]] text with a real date, else NULL.

    Missing parts take their lowest value; '2020/3/4 5:06', '2015-02-30 ...' and
    a seconds field of 60 give NULL.
    """
    t = trimmed(c)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def parse_moment(c: Column | str) -> Column:
    """As :func:`parse_timestamp`, but NULL for a text without a time of day."""
    return F.when(F.contains(trimmed(c), F.lit(":")), parse_timestamp(c))


def parse_exact(c: Column | str, type_name: str) -> Column:
    """Parse a field of fixed form, without padding: text, int, double or a YYYY-MM-DD HH:MM:SS time.

    '' and anything else than the declared form give NULL.
    """
    c = _col(c)
    if type_name == "string":
        return blank_to_null(c)
    pattern = {"int": WHOLE_PATTERN, "double": NUMBER_PATTERN, "timestamp_ntz": FULL_TIMESTAMP_PATTERN}[type_name]
    return F.when(c.rlike(pattern), c.try_cast(type_name))


def parse_declared(c: Column | str, type_name: str) -> Column:
    """Parse text into one of the declared landing types."""
    if type_name == "string":
        return _col(c)
    if type_name == "int":
        return parse_whole(c)
    if type_name == "double":
        return parse_number(c)
    if type_name == "timestamp_ntz":
        return parse_timestamp(c)
    raise ValueError(f"unsupported declared type {type_name!r}")


def parsed_landing(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Landing rows with typed trip fields, as every landing report reads them.

    zones and duration are whole numbers, money is a number, pickup and drop-off
    are timestamps; anything unparsable is NULL. ``keep`` lists raw columns to
    carry along unchanged.
    """
    return df.select(
        *[F.col(k) for k in keep],
        parse_whole("pickup_zone").alias("pickup_zone_id"),
        parse_whole("dropoff_zone").alias("dropoff_zone_id"),
        parse_whole("trip_time_by_sec").alias("duration_sec"),
        parse_timestamp("pickup_time").alias("pickup_ts"),
        parse_timestamp("dropoff_time").alias("dropoff_ts"),
        parse_number("fare").alias("fare_value"),
        parse_number("tips").alias("tips_value"),
        parse_number("total").alias("total_value"),
    )
