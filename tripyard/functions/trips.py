"""Scalar column functions of the trip domain.

All are built-in expressions: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions.parsing import blank_to_null, parse_number

_TWO_POW_53 = float(2**53)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """num / den of two number texts, rounded half away from zero.

    Rounding works on the quotient's shortest decimal form, so 29/200 gives 0.15
    and -1/8 gives -0.13. NULL for a zero, NULL or non-numeric divisor and for a
    NULL or non-numeric numerator. Safe under ANSI mode.
    """
    return F.round(F.try_divide(parse_number(num), parse_number(den)), scale)


def tips_rate(tips: Column | str = "tips", total: Column | str = "total") -> Column:
    """Tip over the trip total (not the fare), two decimals."""
    return rounded_ratio(tips, total, 2)


def text_date_parts(c: Column | str = "pickup_time") -> tuple[Column, Column, Column]:
    """Characters 1-4, 6-7 and 9-10 of a time text, unparsed; an empty slice is NULL.

    '2020/3/4 5:06' gives '2020', '3/', ' 5'.
    """
    c = _col(c)
    return (
        blank_to_null(F.substring(c, 1, 4)),
        blank_to_null(F.substring(c, 6, 2)),
        blank_to_null(F.substring(c, 9, 2)),
    )


def date_parts(ts: Column | str) -> tuple[Column, Column]:
    """4-digit year and 2-digit month of a parsed timestamp, as text."""
    ts = _col(ts)
    return F.date_format(ts, "yyyy"), F.date_format(ts, "MM")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds (fractional) for zone-free timestamps; no time-zone shifts."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(1_000_000.0)


def coordinate_text(c: Column | str) -> Column:
    """A parsed coordinate as its shortest decimal text ('-73.9912', '0.0'), without exponent: 0.0001 gives '0.0001'."""
    text = _col(c).cast("string")
    digits = F.rtrim(text.try_cast("decimal(38,18)").cast("string"), F.lit("0"))
    plain = F.when(F.endswith(digits, F.lit(".")), F.concat(digits, F.lit("0"))).otherwise(digits)
    return F.when(F.contains(text, F.lit("E")), F.coalesce(plain, text)).otherwise(text)


def row_text(columns: Sequence[Column | str], sep: str = " ") -> Column:
    """Values joined with ``sep``; a NULL prints as 'None'."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("None")) for c in columns])


def unit_hash(columns: Sequence[Column | str], seed: int) -> Column:
    """Repeatable value in [0, 1) from a seeded 64-bit hash of ``columns``.

    It depends only on the seed and the values, so it is the same under any
    partitioning of the input and on every rerun.
    """
    h = F.xxhash64(F.lit(int(seed)), *[_col(c) for c in columns])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def uniform_value(columns: Sequence[Column | str], seed: int, low: float = 0.0, high: float = 1.0) -> Column:
    """Repeatable uniform value in [low, high) keyed by the row's values."""
    if not high > low:
        raise ValueError("high must be greater than low")
    return F.lit(float(low)) + F.lit(float(high - low)) * unit_hash(columns, seed)


def indicator(predicate: Column) -> Column:
    """1 where the predicate holds, otherwise 0 (a NULL result counts as 0)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))
