"""Row listings: limited and previewed rows.

A limit with an order is planned as a top-n sort (each task keeps its best n,
then one merge), never a full sort of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_rows(df: DataFrame, n: int = 20, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows under ``order_by``; any ``n`` rows without an order."""
    if order_by is None:
        return df.limit(n)
    return df.orderBy(*order_by).limit(n)


def truncated_text(c: Column | str, width: int = 20) -> Column:
    """A value as display text: NULL as 'null'; longer than ``width`` becomes its first width-3 characters and '...'."""
    text = F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("null"))
    cut = F.concat(F.substring(text, 1, width - 3), F.lit("..."))
    return F.when(F.char_length(text) > width, cut).otherwise(text)


def preview(df: DataFrame, n: int = 20, width: int = 20, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Up to ``n`` rows with every column shown as truncated text, as a console preview prints them."""
    rows = first_rows(df, n, order_by)
    return rows.select(*[truncated_text(c, width).alias(c) for c in df.columns])
