"""Loaded tables against raw inputs, and the decision reports on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from scanlake import jobs
from scanlake.operators.relational import sort_by_levels

LONG = ("modality string, study string, scan_type string, bids_name string, fd_threshold string, site string, "
        "date date, tool_version string, file_name string, line_no long, metric string, measurement double")


def long_rows(spark, rows):
    """Rows of (scan, version, file, day, value) of one metric."""
    return spark.createDataFrame(
        [("anat", "S", "T1w", scan, None, "A", day and dt.date(2020, 1, day), version, file, 1, "m", value)
         for scan, version, file, day, value in rows], LONG)


def test_summary_sorts_by_first_appearance(spark):
    levels = spark.createDataFrame([("study", "Z", 1), ("study", "A", 2), ("site", "Z", 9)],
                                   "column_name string, value string, level long")
    rows = spark.createDataFrame([("A", "02"), (None, "01"), ("Z", "02"), ("Z", "01"), ("new", "01")],
                                 "Study string, Visit string")
    found = [tuple(r) for r in sort_by_levels(rows, levels, {"Study": "study", "Visit": None}).collect()]
    assert found[:3] == [("Z", "01"), ("Z", "02"), ("A", "02")] and set(found[3:]) == {(None, "01"), ("new", "01")}


def test_summary_job_follows_the_levels(spark, small_dir):
    levels = {(r["column_name"], r["value"]): r["level"] for r in jobs.category_levels(spark, small_dir).collect()}
    rows = jobs.cohort_summary_by_level(spark, small_dir).collect()
    places = [(levels["study", r["Study"]], levels["diagnosis", r["Group"]], levels["site", r["Site"]], r["Visit"])
              for r in rows]
    assert places == sorted(places) and len(rows) > 1
    assert sorted(map(tuple, rows)) == sorted(map(tuple, jobs.cohort_summary(spark, small_dir).collect()))


@pytest.mark.parametrize("single_file", [True, False])
def test_functional_extract_is_exported(spark, small_dir, tmp_path, single_file):
    extract = jobs.bold_extract(spark, small_dir)
    back = jobs.bold_csv_export(spark, small_dir, str(tmp_path), single_file)
    assert (tmp_path / "bold.csv").is_file() == single_file
    assert back.schema == extract.schema or back.dtypes == extract.dtypes
    assert back.exceptAll(extract).isEmpty() and extract.exceptAll(back).isEmpty()
