"""Row predicates with the null handling the selections need.

A selection list may hold ``None``, which then matches a null value; SQL's
``IN`` would yield null there and drop the row.  An empty list selects
nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_member(col: str | Column, values: Iterable) -> Column:
    """``col`` is one of ``values``; ``None`` among the values matches null.

    Made for filters: a null that is not among the values gives null, which a
    filter drops and a Parquet scan can use.
    """
    values = list(values)
    c = _col(col)
    present = [v for v in values if v is not None]
    cond = c.isin(present) if present else None
    if any(v is None for v in values):
        cond = c.isNull() if cond is None else (c.isNull() | cond)
    return F.lit(False) if cond is None else cond


def filter_members(df: DataFrame, selection: dict[str, Iterable]) -> DataFrame:
    """Keep rows whose columns are all members of their lists."""
    cond = F.lit(True)
    for name, values in selection.items():
        cond = cond & is_member(name, values)
    return df.filter(cond)


def filter_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows whose column equals ``value`` (null matches nothing)."""
    return df.filter(F.col(col) == F.lit(value))


def exclude_pattern(df: DataFrame, col: str, regex: str) -> DataFrame:
    """Drop rows whose column matches ``regex``; rows with a null value stay."""
    return df.filter(~F.coalesce(F.col(col).rlike(regex), F.lit(False)))


def is_number(col: str | Column) -> Column:
    """Neither null nor NaN."""
    c = _col(col)
    return c.isNotNull() & ~F.isnan(c)
