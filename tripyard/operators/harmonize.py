"""Turn any yellow-cab layout into the canonical 24-column table.

The era table in :mod:`tripyard.schemas` says which source field feeds each
canonical column and which sentinel fills the columns an era lacks. One
function builds the projection for every era; files and raw lines share it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.parsing import parse_exact
from tripyard.functions.trips import coordinate_text, date_parts
from tripyard.schemas import (
    CANONICAL_YELLOW_FIELDS,
    COORDINATE_COLUMNS,
    YELLOW_ERAS,
    YellowEra,
    yellow_source_type,
)

TAXI_TYPE = "yellow"


def line_field(fields: str, era: YellowEra, name: str) -> Column:
    """A typed source field from the column that holds a line's split text."""
    return parse_exact(F.get(fields, F.lit(era.fields.index(name))), yellow_source_type(name))


def canonical_columns(era: YellowEra, source: Callable[[str], Column] = F.col) -> list[Column]:
    """Canonical columns, in order and named, from the fields of one era."""
    return [c.alias(name) for name, c in canonical_expressions(era, source)]


def canonical_expressions(era: YellowEra, source: Callable[[str], Column] = F.col) -> list[tuple[str, Column]]:
    """(name, expression) of every canonical column for one era.

    ``source(name)`` gives a typed source field. Columns the era lacks get the
    era's sentinel (0, 0.0 or '', never NULL); raw coordinates become their
    shortest decimal text; year and month come from the row's parsed pickup.
    """
    year, month = date_parts(source("pickup_datetime"))
    out = []
    for name, type_name in CANONICAL_YELLOW_FIELDS:
        if name == "taxi_type":
            c = F.lit(TAXI_TYPE)
        elif name == "trip_year":
            c = year
        elif name == "trip_month":
            c = month
        elif name in era.defaults:
            c = F.lit(era.defaults[name]).cast(type_name)
        elif name in COORDINATE_COLUMNS:
            c = coordinate_text(source(name))
        else:
            c = source(name).cast(type_name)
        out.append((name, c))
    return out


def harmonize(df: DataFrame, era: YellowEra, keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows of one era's files → canonical 24 columns (plus ``keep`` columns)."""
    return df.select(*canonical_columns(era), *[F.col(k) for k in keep])


def union_conformed(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack harmonised frames by column name, keeping duplicates."""
    if not frames:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b), frames)


def era_of_period(period: Column) -> Column:
    """Era letter of a 'YYYY-MM' period column, NULL when no layout covers it."""
    expr = None
    for era in YELLOW_ERAS:
        cond = period >= F.lit(era.first_period)
        if era.last_period is not None:
            cond = cond & (period <= F.lit(era.last_period))
        expr = F.when(cond, F.lit(era.letter)) if expr is None else expr.when(cond, F.lit(era.letter))
    return expr


def parse_lines(lines: DataFrame, keep: Sequence[str] = ("period",), eras: Sequence[YellowEra] = YELLOW_ERAS) -> DataFrame:
    """Raw lines of monthly files (``period``, ``line``) → canonical rows plus ``keep``.

    Each line is parsed with its file's layout, chosen by period and never by
    the line's width: fields split at commas and bind by position; empty,
    missing or unparsable fields are NULL and extra fields are ignored. Blank
    lines are dropped. A period no layout covers stops the job with an error
    naming it. One scan, one pass: each row runs the parsers of its own era only.
    """
    era = era_of_period(F.col("period"))
    checked = lines.filter(F.trim(F.col("line")) != "").withColumn("_era", era).filter(
        F.when(
            F.col("_era").isNull(),
            F.raise_error(F.concat(F.lit("no yellow-cab file layout for period "), F.col("period"))),
        ).otherwise(F.lit(True))
    )
    parsed = checked.select(*keep, "_era", F.split("line", ",", -1).alias("_fields"))
    per_era = {e.letter: [c for _, c in canonical_expressions(e, lambda n, e=e: line_field("_fields", e, n))] for e in eras}
    out = []
    for i, (name, _) in enumerate(CANONICAL_YELLOW_FIELDS):
        c = None
        for e in eras:
            branch = per_era[e.letter][i]
            c = F.when(F.col("_era") == e.letter, branch) if c is None else c.when(F.col("_era") == e.letter, branch)
        out.append(c.alias(name))
    return parsed.select(*out, *[F.col(k) for k in keep])
