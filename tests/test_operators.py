"""Operators against brute-force answers on small rows built here, odd rows included."""

from __future__ import annotations

import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanlake.functions.expressions import compose_key, extract_entity, split_columns
from scanlake.functions.predicates import exclude_pattern, is_member
from scanlake.operators.relational import browse_page, latest_per_key, unpivot_range


def q5(values, p):
    """Box-plot quantile: position n*p + 0.5 clamped to [1, n], interpolated."""
    xs = sorted(values)
    n = len(xs)
    h = min(max(n * p + 0.5, 1.0), float(n))
    lo, hi = math.floor(h), math.ceil(h)
    return xs[lo - 1] + (h - lo) * (xs[hi - 1] - xs[lo - 1])


def brute_box(values):
    xs = sorted(values)
    q1, med, q3 = q5(xs, 0.25), q5(xs, 0.5), q5(xs, 0.75)
    iqr = q3 - q1
    low = min(q1, min(v for v in xs if v >= q1 - 1.5 * iqr))
    high = max(q3, max(v for v in xs if v <= q3 + 1.5 * iqr))
    out = sum(1 for v in xs if v < low or v > high)
    return (len(xs), xs[0], q1, med, q3, xs[-1], low, high, out)


def test_latest_per_key_keeps_ties_and_drops_undated(spark):
    rows = [("v1", "2018-01-10", "a"), ("v1", "2018-01-12", "b"), ("v1", "2018-01-12", "c"),
            ("v2", None, "d"), ("v3", "1900-01-01", "e"), ("v3", None, "f")]
    df = spark.createDataFrame(rows, "k string, d string, x string").withColumn("d", F.to_date("d"))
    got = sorted(r["x"] for r in latest_per_key(df, "k", "d").collect())
    assert got == ["b", "c", "e"]


def test_membership_null_and_empty_lists(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "c string")
    assert df.filter(is_member("c", ["a"])).count() == 1
    assert df.filter(is_member("c", [None, "a"])).count() == 2
    assert df.filter(is_member("c", [])).count() == 0
    kept = exclude_pattern(spark.createDataFrame([("x_PHA_y",), (None,), ("ok",)], "s string"),
                           "s", "_PHA_")
    assert kept.count() == 2


def test_scan_name_and_id_parsing(spark):
    df = spark.createDataFrame([("sub-CMH123456789_ses-01",), ("sub-CMH0001_ses-01_run-2_T1w",),
                                (None,)], "n string")
    got = df.select(extract_entity("n", "sub").alias("sub"), extract_entity("n", "ses").alias("ses"),
                    extract_entity("n", "run").alias("run")).collect()
    assert (got[0]["sub"], got[0]["ses"]) == ("CMH123456789", None)
    assert (got[1]["sub"], got[1]["ses"], got[1]["run"]) == ("CMH0001", "01", "2")
    assert got[2]["sub"] is None
    ids = spark.createDataFrame([("SPASD_CMH_0008",), ("A_B_C_D_E_F",), (None,)], "s string")
    parts = ids.withColumns(split_columns("s", ["a", "b", "c", "d", "e"]))
    keys = [r["k"] for r in parts.select(compose_key(["a", "b", "c", "d"]).alias("k")).collect()]
    assert keys == ["SPASD_CMH_0008_NA", "A_B_C_D", "NA_NA_NA_NA"]


def test_unpivot_range_keeps_nulls_and_extra_columns(spark):
    df = spark.createDataFrame([("s1", 1.0, None, 3.0, "x")], "id string, a double, b double, c double, t string")
    long = unpivot_range(df, ["id", "t"], "a", "c")
    assert long.count() == 3
    assert sorted(r["metric"] for r in long.collect()) == ["a", "b", "c"]


def test_browse_page_total_order(spark):
    rows = [(f"n{i % 7}", f"f{i % 3}", i, None if i % 5 == 0 else f"text {i}") for i in range(60)]
    rows.append((None, "f0", 99, "TEXT last"))
    df = spark.createDataFrame(rows, "name string, file string, line int, note string")
    page = browse_page(df, "TeXt", "name", 7, 3, tie_breakers=("file", "line")).collect()
    matching = [r for r in rows if r[3] is not None and "text" in r[3].lower()]
    key = lambda r: ((r[0] is None, r[0] or ""), (r[1] is None, r[1] or ""), r[2])
    want = sorted(matching, key=key)[14:21]
    assert [r["position"] for r in page] == list(range(15, 22))
    assert [(r["name"], r["file"], r["line"]) for r in page] == [(w[0], w[1], w[2]) for w in want]
