"""The pipeline on a handful of made-up rows whose results were worked out by hand.

The rows cover every group override rule, the three site aliases, both
placeholder dates, a calibration session, an undated visit, columns in a
different order, an unknown motion threshold and a scan with no session.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from scanlake.plans import etl, views

D = dt.date

# Made-up registry, session log and metric rows for the test.
REGISTRY = [
    ("SPN01_CMH_0001", "case_arm_2", D(2018, 1, 10)),
    ("SPN01_CMH_0002", "control_arm_1", D(2018, 2, 20)),
    ("SPN01_CMH_0003", "screening_arm_3", D(2018, 3, 5)),
    ("SPN01_CMH_0178", "case_arm_2", D(2018, 4, 1)),
]
LOGS = [
    ("SPN01_CMH_0001_01_01", "SPINS", D(2018, 1, 10)),
    ("SPN01_CMH_0001_01_02", "SPINS", D(2018, 1, 12)),
    ("SPN01_CMH_0001_01_03", "SPINS", D(2018, 1, 12)),
    ("SPN01_CMH_0002_01_01", "SPINS", D(1900, 1, 1)),
    ("SPN01_CMH_0002_02_01", "SPINS", D(2019, 2, 20)),
    ("SPN01_CMH_0003_01_01", "SPINS", D(1990, 1, 1)),
    ("SPN01_CMH_0004_01_01", "SPINS", None),
    ("SPN01_CMH_0178_01_01", "SPINS", D(2018, 4, 1)),
    ("SPN01_CMH_PHA_FBN0001", "SPINS", D(2018, 1, 1)),
    ("SPN01_ZHH_P001_01_01", "SPINS", D(2018, 5, 1)),
    ("SPN01_ZHH_P991_01_01", "SPINS", D(2018, 5, 2)),
    ("CLZ_ZHH_6001_01_01", "CLZ", D(2018, 6, 1)),
    ("CLZ_ZHH_P001_01_01", "CLZ", D(1900, 1, 1)),
    ("OPT01_UT1_UT10001_01_01", "OPT", D(2018, 7, 1)),
    ("OPT01_UT2_UT99991_01_01", "OPT", D(2018, 7, 2)),
    ("SPASD_CMH_0007_01_01_extra", "SPASD", D(2018, 8, 1)),
    ("SPASD_CMH_0008", "SPASD", D(2018, 8, 2)),
]
ANAT = [
    ("sub-ZHH6001_ses-01_T1w", 0.41, 2.9, 0.58, "m/clz_T1w.tsv", 1),
    ("sub-UT1UT10001_ses-01_T2w", 0.55, 2.1, 0.40, "m/opt_T2w.tsv", 1),
    ("sub-UT2UT99991_ses-01_T2w", 0.60, 2.2, 0.42, "m/opt_T2w.tsv", 2),
    ("sub-CMH0001_ses-01_acq-mprage_run-1_T1w", 0.30, 3.0, 0.60, "m/spins_T1w.tsv", 1),
    ("sub-CMH0001_ses-01_acq-mprage_run-2_T1w", 0.35, None, 0.62, "m/spins_T1w.tsv", 2),
    ("sub-CMH0002_ses-01_run-1_T1w", 0.40, 3.1, 0.61, "m/spins_T1w.tsv", 3),
    ("sub-CMH0002_ses-02_T1w", 0.45, 3.2, 0.63, "m/spins_T1w.tsv", 4),
    ("sub-CMH0003_ses-01_T1w", 0.50, 3.3, 0.64, "m/spins_T1w.tsv", 5),
    ("sub-CMH0178_ses-01_T1w", 2.00, 1.0, 0.20, "m/spins_T1w.tsv", 6),
    ("sub-CMH0004_ses-01_T1w", 0.42, 3.4, 0.65, "m/spins_T1w.tsv", 7),
    ("sub-ZHHP001_ses-01_T1w", 0.38, 3.5, 0.66, "m/spins_T1w.tsv", 8),
]
BOLD = [
    ("sub-CMH0001_ses-01_task-rest_run-1_bold", 0.01, 40.0, 20.0, 50.0, "m/spins_02mm_bold.tsv", 1),
    ("sub-CMH0002_ses-01_task-rest_run-1_bold", 0.02, 60.0, 30.0, 45.0, "m/spins_02mm_bold.tsv", 2),
    ("sub-CMH0001_ses-01_task-rest_run-1_bold", 0.01, 25.0, 12.5, 50.0, "m/spins_03mm_bold.tsv", 1),
    ("sub-CMH0001_ses-01_task-rest_run-1_bold", 0.01, 10.0, 5.0, 50.0, "m/spins_05mm_bold.tsv", 1),
    ("sub-CMH0002_ses-01_task-rest_run-1_bold", 0.02, 16.0, 8.0, 45.0, "m/spins_05mm_bold.tsv", 2),
]


@pytest.fixture(scope="module")
def tables(spark):
    reg = spark.createDataFrame(REGISTRY, "record_id string, redcap_event_name string, mri_doa date")
    logs = spark.createDataFrame(LOGS, "subject_id string, study string, date date") \
        .withColumn("scanner", F.lit("S")).withColumn("inserted_at", F.lit(None).cast("timestamp"))
    anat = spark.createDataFrame(ANAT, "bids_name string, cjv double, cnr double, wm2max double, "
                                       "file_name string, line_no long") \
        .select("bids_name", "cjv", "cnr", "wm2max", F.lit(None).cast("string").alias("tool_version"),
                "file_name", "line_no")
    bold = spark.createDataFrame(BOLD, "bids_name string, aor double, fd_num double, fd_perc double, "
                                       "tsnr double, file_name string, line_no long") \
        .select("bids_name", "aor", "fd_num", "fd_perc", "tsnr",
                F.lit(None).cast("string").alias("tool_version"), "file_name", "line_no")
    sessions = etl.session_table(logs, reg)
    a = etl.anat_scan_table(anat, sessions)
    b = etl.bold_scan_table(bold, sessions)
    return {"sessions": sessions, "anat": a, "bold": b}


def test_sessions(tables):
    got = {r["new_id"]: (r["date"], r["diagnosis"]) for r in tables["sessions"].collect()}
    assert tables["sessions"].count() == 13
    assert got == {
        "CLZ_ZHH_6001_01": (D(2018, 6, 1), "Control"),
        "CLZ_ZHH_P001_01": (None, "Pilot"),
        "OPT01_UT1_UT10001_01": (D(2018, 7, 1), "Case"),
        "OPT01_UT2_UT99991_01": (D(2018, 7, 2), "Pilot"),
        "SPASD_CMH_0007_01": (D(2018, 8, 1), "Control"),
        "SPASD_CMH_0008_NA": (D(2018, 8, 2), "Case"),
        "SPN01_CMH_0001_01": (D(2018, 1, 12), "Case"),
        "SPN01_CMH_0002_01": (D(2018, 2, 20), "Control"),
        "SPN01_CMH_0002_02": (D(2019, 2, 20), "Case"),
        "SPN01_CMH_0003_01": (D(2018, 3, 5), "Case"),
        "SPN01_CMH_0178_01": (D(2018, 4, 1), "Control"),
        "SPN01_ZHH_P001_01": (D(2018, 5, 1), "Travelling Phantom"),
        "SPN01_ZHH_P991_01": (D(2018, 5, 2), "Pilot"),
    }


def test_scan_tables_and_long_table(tables):
    a, b = tables["anat"], tables["bold"]
    assert a.count() == 11 and b.count() == 5
    assert [r["bids_name"] for r in a.filter(F.col("diagnosis").isNull()).collect()] == \
        ["sub-CMH0004_ses-01_T1w"]
    sites = {(r["study"], r["site"]) for r in a.select("study", "site").distinct().collect()}
    assert sites == {("CLZ", "ZHP"), ("OPT", "CMH"), ("OPT", "CMP"), ("SPINS", "CMH"), ("SPINS", "ZHH")}
    thresholds = sorted((r["fd_threshold"] or "") for r in b.collect())
    assert thresholds == ["", "0.2 mm", "0.2 mm", "0.5 mm", "0.5 mm"]
    long = etl.long_metric_table(a, b)
    assert long.count() == 53
    assert long.filter(F.col("measurement").isNull()).count() == 1


def test_category_levels_first_appearance(tables):
    levels = views.category_levels(tables["anat"], tables["bold"])
    diag = [r["value"] for r in levels.filter(F.col("column_name") == "diagnosis")
            .orderBy("level").collect()]
    # Anatomical files in name order: clz, opt, spins.
    assert diag == ["Control", "Case", "Pilot", "Travelling Phantom"]
    metrics = [r["value"] for r in levels.filter(F.col("column_name") == "metric")
               .orderBy("level").collect()]
    assert metrics == ["cjv", "cnr", "wm2max", "aor", "fd_num", "fd_perc", "tsnr"]
