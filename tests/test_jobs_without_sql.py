"""Jobs whose result has no exact SQL statement: checked against exact or brute-force values."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from scanlake import jobs
from scanlake.functions.predicates import is_number
from scanlake.plans import models


def test_points_and_timeline_follow_the_slice(spark, small_dir):
    slice_rows = jobs.metric_slice(spark, small_dir)
    pts = jobs.metric_points(spark, small_dir)
    assert pts.count() == slice_rows.filter(is_number("measurement")).count()
    labels = {}
    for r in pts.collect():
        key = (r["new_id"], r["diagnosis"], r["metric"], r["measurement"])
        assert labels.setdefault(key, r["label"]) == r["label"]
        assert "<" not in r["label"]
    tl = jobs.metric_timeline(spark, small_dir)
    want = slice_rows.filter(is_number("measurement") & F.col("date").isNotNull()).count()
    assert tl.count() == want


def test_points_sample_counts_and_rows(spark, medium_dir):
    pts = jobs.metric_points(spark, medium_dir)
    sample = jobs.metric_points_sample(spark, medium_dir, k=5)
    sizes = Counter((r["study"], r["site"]) for r in pts.collect())
    got = Counter((r["study"], r["site"]) for r in sample.collect())
    assert got == Counter({g: min(n, 5) for g, n in sizes.items()})
    all_rows = Counter(tuple(r) for r in pts.collect())
    for row, n in Counter(tuple(r) for r in sample.collect()).items():
        assert all_rows[row] >= n


def test_approx_subject_counts_within_bounds(spark, medium_dir):
    approx = {(r["study"], r["site"], r["modality"]): r["participants"]
              for r in jobs.approx_subject_counts(spark, medium_dir).collect()}
    anat, bold = jobs.anat_scan_table(spark, medium_dir), jobs.bold_scan_table(spark, medium_dir)
    exact_df = anat.select("study", "site", "modality", "subject_id").unionByName(
        bold.select("study", "site", "modality", "subject_id")).groupBy("study", "site", "modality") \
        .agg(F.count_distinct("subject_id").alias("n"))
    exact = {(r["study"], r["site"], r["modality"]): r["n"] for r in exact_df.collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n + 2


def test_approx_quartiles_within_rank_error(spark, small_dir):
    long = jobs.long_metric_table(spark, small_dir).filter(
        F.col("fd_threshold").isNull() | (F.col("fd_threshold") == "0.2 mm"))
    values = {}
    for r in long.filter(is_number("measurement")).select(
            "modality", "metric", "study", "site", "measurement").collect():
        values.setdefault(tuple(r[:4]), []).append(r["measurement"])
    got = jobs.approx_metric_quartiles(spark, small_dir).collect()
    assert {tuple(r[:4]) for r in got} == set(values)
    for r in got:
        xs = values[tuple(r[:4])]
        n = len(xs)
        assert r["n"] == n and r["q1"] <= r["median"] <= r["q3"]
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            below = sum(1 for x in xs if x < q)
            upto = sum(1 for x in xs if x <= q)
            assert below <= p * n + 0.01 * n + 1e-9 and upto >= p * n - 0.01 * n - 1e-9


def test_scan_flag_report_counts_outliers(spark, small_dir):
    flags = jobs.scan_flag_report(spark, small_dir)
    outliers = jobs.metric_outliers(spark, small_dir)
    per_row = Counter()
    for (mod, f, line), metrics in _group(outliers.select("modality", "file_name", "line_no", "metric")
                                          .distinct().collect()).items():
        per_row[(mod, f, line)] = len(metrics)
    rows = flags.collect()
    assert len(rows) == len({(r["modality"], r["file_name"], r["line_no"]) for r in rows})
    for r in rows:
        assert r["outlier_metrics"] == per_row.get((r["modality"], r["file_name"], r["line_no"]), 0)
        if r["modality"] == "anat":
            assert r["high_motion"] is False


def _group(rows):
    out = {}
    for r in rows:
        out.setdefault((r[0], r[1], r[2]), set()).add(r[3])
    return out


def test_models_run_on_the_tables(spark, small_dir):
    acc = jobs.site_predictability(spark, small_dir).collect()
    assert {r["modality"] for r in acc} <= {"anat", "bold"}
    for r in acc:
        assert 0.0 <= r["accuracy"] <= 1.0 and r["n_test"] >= 0
    scores = jobs.scan_anomaly_model(spark, small_dir)
    bold = jobs.bold_scan_table(spark, small_dir)
    assert scores.count() == jobs.anat_scan_table(spark, small_dir).count() + models.one_threshold_rows(bold).count()
    assert all(r["distance"] is not None and not math.isnan(r["distance"])
               for r in scores.select("distance").collect())
    adj = jobs.site_harmonization(spark, small_dir)
    assert adj.filter(F.col("adjusted_measurement").isNull()).count() == 0
