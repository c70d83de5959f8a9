"""Scalar column expressions.

All of these build Catalyst expressions, so they run inside whole-stage
code generation on the executors; none of them needs a Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more letters or digits, in any script: the value of a scan-name tag.
ALNUM_RUN = r"[\p{L}\p{Nd}]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compose_key(cols: Sequence[str | Column], sep: str = "_", null_text: str = "NA") -> Column:
    """Join fields with ``sep``, writing a missing field as ``null_text``.

    Unlike ``concat_ws`` alone, a null field keeps its place in the key.
    """
    return F.concat_ws(sep, *[F.coalesce(_col(c), F.lit(null_text)) for c in cols])


def split_columns(col: str | Column, names: Sequence[str], sep: str = "_") -> dict[str, Column]:
    """Split a string into named pieces.

    Missing pieces are null and pieces after the last name are dropped; a
    null input gives null pieces.  Returns ``{name: expression}`` for
    ``withColumns``.
    """
    parts = F.split(_col(col), re.escape(sep), -1)
    return {name: F.get(parts, i) for i, name in enumerate(names)}


def extract_entity(col: str | Column, tag: str) -> Column:
    """The first run of letters and digits after ``<tag>-`` that is followed by ``_``.

    Null when no such run exists, so a tag at the very end of a name is not
    taken.
    """
    pattern = re.escape(tag) + "-(" + ALNUM_RUN + ")_"
    return F.nullif(F.regexp_extract(_col(col), pattern, 1), F.lit(""))


def match_pattern(col: str | Column, regex: str) -> Column:
    """Regex search anywhere in the value; null for a null value."""
    return _col(col).rlike(regex)


def file_stem(col: str | Column, extension: str = ".tsv") -> Column:
    """The base name of a path without its folder and without ``extension``."""
    base = F.substring_index(_col(col), "/", -1)
    return F.regexp_replace(base, re.escape(extension) + "$", "")


def file_base(col: str | Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(_col(col), "/", -1)


def file_folder(col: str | Column) -> Column:
    """The part of a path before its last ``/`` (empty when there is none)."""
    return F.regexp_extract(_col(col), r"^(.*)/[^/]*$", 1)


def upper_case(col: str | Column) -> Column:
    return F.upper(_col(col))


def slice_fixed_width(col: str | Column, start: int, stop: int) -> Column:
    """Characters ``start`` to ``stop`` (1-based, inclusive); empty when shorter."""
    return F.substring(_col(col), start, stop - start + 1)


def recode_values(col: str | Column, mapping: Iterable[tuple[str, str]]) -> Column:
    """Map codes to labels by exact match; any other code, or null, gives null."""
    c = _col(col)
    expr = None
    for code, label in mapping:
        expr = F.when(c == code, label) if expr is None else expr.when(c == code, label)
    return expr if expr is not None else F.lit(None).cast("string")


def apply_rules(rules: Sequence[tuple[Column, str]], otherwise: Column) -> Column:
    """Ordered override rules: the first condition that holds gives its value.

    A condition that is null counts as not holding; when none holds the
    ``otherwise`` value stays.
    """
    expr = None
    for cond, value in rules:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return otherwise if expr is None else expr.otherwise(otherwise)


def remap_by_keys(value: str | Column, key: str | Column,
                  mapping: Iterable[tuple[str, str, str]]) -> Column:
    """Replace ``value`` by a new one looked up on ``(key, value)``; others pass through."""
    v, k = _col(value), _col(key)
    rules = [((k == key_value) & (v == old), new) for key_value, old, new in mapping]
    return apply_rules(rules, v)


def fill_default(col: str | Column, default) -> Column:
    return F.coalesce(_col(col), F.lit(default))


def repair_dates(col: str | Column, placeholders: Iterable, replacement: str | Column) -> Column:
    """Replace placeholder dates by ``replacement``, even when that is null."""
    c = _col(col)
    return F.when(c.isin(list(placeholders)), _col(replacement)).otherwise(c)


def point_label(new_id: str | Column, diagnosis: str | Column, metric: str | Column,
                measurement: str | Column) -> Column:
    """A plain-text label for one plotted point; null parts print as ``NA``.

    Equal inputs always give equal labels.
    """
    def txt(c):
        return F.coalesce(_col(c).cast("string"), F.lit("NA"))

    return F.concat(F.lit("Subject: "), txt(new_id), F.lit(" | Diagnosis: "), txt(diagnosis),
                    F.lit(" | "), txt(metric), F.lit(": "), txt(measurement))
