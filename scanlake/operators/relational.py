"""General relational building blocks.

Nothing here knows about imaging data.  The helpers add the null handling
the cleaning rules need (null keys that match each other, null-last sorts)
on top of the DataFrame API, and keep every operation declarative so the
optimizer can push filters and prune columns through them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.config import shared_dir


def front_columns(df: DataFrame, front: Sequence[str]) -> DataFrame:
    """Move ``front`` columns first and keep the others in their order."""
    rest = [c for c in df.columns if c not in front]
    return df.select(*front, *rest)


def column_range(df: DataFrame, first: str, last: str) -> list[str]:
    """The columns from ``first`` to ``last`` inclusive, by position."""
    cols = df.columns
    i, j = cols.index(first), cols.index(last)
    if j < i:
        raise ValueError(f"column {last!r} comes before {first!r}")
    return cols[i:j + 1]


def join_null_safe(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                   right_keys: Sequence[str] | None = None, how: str = "inner",
                   keep_right_keys: bool = False) -> DataFrame:
    """Equi-join in which null keys match each other.

    The right key columns are dropped from the result unless asked for, so
    the left key names are kept.  Catalyst still plans this as a hash or
    sort-merge join on the keys, and adaptive execution may turn it into a
    broadcast join when the right side turns out small.
    """
    right_keys = list(right_keys or left_keys)
    tmp = [f"__rk{i}_{k}" for i, k in enumerate(right_keys)]
    r = right.withColumnsRenamed(dict(zip(right_keys, tmp)))
    cond = [F.col(lk).eqNullSafe(F.col(t)) for lk, t in zip(left_keys, tmp)]
    joined = left.join(r, cond, how)
    if keep_right_keys:
        return joined.withColumnsRenamed(dict(zip(tmp, right_keys)))
    return joined.drop(*tmp)


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Rows whose ``order_col`` equals the largest non-null value of their key.

    Ties are all kept; rows with a null ``order_col`` never win, and a key
    with only nulls gives no rows.  Built as a partial aggregate joined back
    on (key, value) rather than a window, so a key holding a large share of
    the rows is reduced map-side and never sorted in one task.
    """
    latest = df.groupBy(key).agg(F.max(order_col).alias(order_col)).filter(F.col(order_col).isNotNull())
    return df.join(latest, [key, order_col], "inner").select(*df.columns)


def sort_by_levels(df: DataFrame, levels: DataFrame, order: dict[str, str | None]) -> DataFrame:
    """Sort by the level of category values instead of their text.

    ``order`` maps each sort column to its ``column_name`` in ``levels``
    (``column_name, value, level``), or to None to sort it by text.  Unknown and
    null values come last.
    """
    out, by = df, []
    for i, (c, name) in enumerate(order.items()):
        if name is None:
            by.append(F.asc_nulls_last(c))
            continue
        level = levels.filter(F.col("column_name") == name).select(
            F.col("value").alias(f"_value{i}"), F.col("level").alias(f"_level{i}"))
        out = out.join(level, F.col(c) == F.col(f"_value{i}"), "left")
        by.append(F.asc_nulls_last(f"_level{i}"))
    return out.orderBy(*by).select(*df.columns)


def matching_rows(df: DataFrame, search: str, text_cols: Iterable[str] | None = None) -> DataFrame:
    """Rows with ``search`` in a text column, ignoring case; an empty search keeps all."""
    if not search:
        return df
    if text_cols is None:
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    found = F.lit(False)
    for c in text_cols:
        found = found | F.coalesce(F.lower(F.col(c)).contains(search.lower()), F.lit(False))
    return df.filter(found)


def numbered(df: DataFrame, order: Sequence[str], position_col: str = "position") -> DataFrame:
    """All rows with their 1-based position in ascending order, nulls last.

    The sorted rows are checkpointed with the number of their partition, so
    that the partition sizes and the rows agree on every run.
    """
    by = [F.asc_nulls_last(c) for c in order]
    shared_dir(df.sparkSession)
    placed = df.repartitionByRange(*by).sortWithinPartitions(*by).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")) \
        .checkpoint(eager=True)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_from"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("_part", "_from", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    position = (F.col("_before") + F.col("_row") - F.col("_from") + 1).cast("long")
    return placed.join(firsts, "_part").select(position.alias(position_col), *df.columns)


def browse_page(df: DataFrame, search: str, sort_col: str, page_size: int, page: int,
                tie_breakers: Sequence[str] = (), ascending: bool = True,
                text_cols: Iterable[str] | None = None,
                position_col: str = "position") -> DataFrame:
    """One page of rows matching a case-insensitive text search, in a total order.

    Only ``offset + page_size`` rows per partition travel to the final
    merge (a top-k sort), so paging does not sort the whole extract in one
    task.
    """
    if page < 1 or page_size < 0:
        raise ValueError("page is 1-based and page_size must not be negative")
    out = matching_rows(df, search, text_cols)
    order_cols = [sort_col] + [c for c in tie_breakers if c != sort_col]
    order = [(F.asc_nulls_last(c) if ascending or i else F.desc_nulls_last(c))
             for i, c in enumerate(order_cols)]
    offset = (page - 1) * page_size
    top = out.orderBy(*order).offset(offset).limit(page_size) if offset else \
        out.orderBy(*order).limit(page_size)
    w = Window.orderBy(*order)
    return top.withColumn(position_col, F.row_number().over(w) + F.lit(offset)) \
        .select(position_col, *df.columns)


def unpivot_columns(df: DataFrame, ids: Sequence[str], values: Sequence[str],
                    variable: str = "metric", value: str = "measurement") -> DataFrame:
    """Wide to long over the given value columns, cast to double; nulls stay."""
    casted = df.select(*ids, *[F.col(v).cast("double").alias(v) for v in values])
    return casted.unpivot(list(ids), list(values), variable, value)


def unpivot_range(df: DataFrame, ids: Sequence[str], first: str, last: str,
                  variable: str = "metric", value: str = "measurement") -> DataFrame:
    """Wide to long over the inclusive positional column range ``first..last``."""
    return unpivot_columns(df, ids, column_range(df, first, last), variable, value)
