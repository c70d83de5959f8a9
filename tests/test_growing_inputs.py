"""Inputs that grow or arrive late, stores that are written twice, and models with known effects."""

from __future__ import annotations

import math
import shutil

import pytest
from pyspark.sql import functions as F

from scanlake import jobs
from scanlake.plans import models


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_files_added_between_calls_are_read(spark, small_dir, tmp_path):
    target = tmp_path / "enrolment_records.parquet"
    target.mkdir()
    shutil.copy(f"{small_dir}/enrolment_records.parquet", target / "a.parquet")
    n = jobs.registry_table(spark, str(tmp_path)).count()
    shutil.copy(f"{small_dir}/enrolment_records.parquet", target / "b.parquet")
    assert n > 0 and jobs.registry_table(spark, str(tmp_path)).count() == 2 * n


def test_harmonised_sites_have_equal_means_and_keep_their_spread(spark):
    # Made-up values: two sites with spread near 1 and means ten apart.
    values = [(site, shift + z) for site, shift in (("AAA", 0.0), ("BBB", 10.0))
              for z in (-1.5, -0.8, -0.2, 0.2, 0.8, 1.5) * 20]
    long = spark.createDataFrame(values, "site string, measurement double").select(
        F.lit("anat").alias("modality"), F.lit("cnr").alias("metric"), F.lit("S").alias("study"), "site",
        F.lit("b").alias("bids_name"), F.lit("f").alias("file_name"), F.lit(1).alias("line_no"),
        F.lit("v").alias("new_id"), F.lit(None).cast("string").alias("fd_threshold"), "measurement")
    got = {r["site"]: r for r in models.site_harmonization(long).groupBy("site").agg(
        F.avg("adjusted_measurement").alias("m"), F.stddev("adjusted_measurement").alias("s")).collect()}
    assert math.isclose(got["AAA"]["m"], got["BBB"]["m"], abs_tol=0.01)
    assert all(0.9 < r["s"] < 1.1 for r in got.values())


def test_every_functional_scan_is_scored(spark, small_dir):
    scores = jobs.scan_anomaly_model(spark, small_dir).select("bids_name").distinct()
    assert jobs.bold_scan_table(spark, small_dir).select("bids_name").distinct() \
        .join(scores, "bids_name", "left_anti").count() == 0


def test_browsing_numbers_all_functional_matches(spark, small_dir):
    rows = jobs.bold_extract_browse(spark, small_dir).orderBy("position").collect()
    extract = [r for r in jobs.bold_extract(spark, small_dir).collect()
               if any(isinstance(v, str) and "ses-02" in v.lower() for v in r)]
    assert [r["position"] for r in rows] == list(range(1, len(extract) + 1))
    keys = [(r["bids_name"], r["file_name"], r["line_no"]) for r in rows]
    assert keys == sorted((r["bids_name"], r["file_name"], r["line_no"]) for r in extract)
