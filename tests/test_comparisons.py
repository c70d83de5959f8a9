"""Comparisons over usable scans against plain versions in Python."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from scanlake import jobs
from scanlake.plans import comparisons, models, views

VALUES = ("modality string, study string, scan_type string, site string, metric string, diagnosis string, "
          "subject_id string, session_id string, measurement double")


def values(spark, rows):
    return spark.createDataFrame([("anat", "S", "T1w", *r) for r in rows], VALUES)


def by_group(df, *keys):
    out = defaultdict(list)
    for r in df.collect():
        out[tuple(r[k] for k in keys)].append(r)
    return out


def test_groups_are_compared_over_all_pairs(spark, medium_dir):
    rng = random.Random(5)
    rows = [(site, "m", group, "p", "1", rng.choice([-2.0, -0.5, 0.0, 0.5, 1.0, 3.0]) + (group == "Case") * lift)
            for site, lift in (("A", 0), (None, 1)) for group in ("Case", "Control", "Pilot") for _ in range(37)]
    rows += [("only", "m", "Case", "p", "1", 1.0)]
    for found, given in ((comparisons.group_quality_difference(values(spark, rows)), values(spark, rows)),
                         (jobs.group_quality_difference(spark, medium_dir), jobs._usable_values(spark, medium_dir))):
        want = {}
        for key, group in by_group(given, *comparisons.SITE_KEYS).items():
            a, b = ([r["measurement"] for r in group if r["diagnosis"] == g] for g in ("Case", "Control"))
            if a and b:
                higher = sum((x > y) + (x == y) / 2 for x in a for y in b) / len(a) / len(b)
                want[key] = pytest.approx((len(a), len(b), median(a), median(b), higher))
        assert want and {tuple(r[:5]): tuple(r[5:]) for r in found.collect()} == want


def test_reliability_follows_the_analysis_of_variance(spark, medium_dir):
    rng = random.Random(6)
    rows = [("A", "m", "Case", person, visit, base + rng.random())
            for base, person in enumerate(["1", "2", None, "4"]) for visit in ["01", "02", None][:base or 1] for _ in "ab"]
    rows += [("same", "m", "Case", p, v, 1.0) for p in "12" for v in "12"]
    # Scans differ, the means of the visits do not.
    rows += [("flat", "m", "Case", p, v, x) for p in "12" for v in "12" for x in (1.0, 3.0)]
    for found, given in ((comparisons.metric_reliability(values(spark, rows)), values(spark, rows)),
                         (jobs.metric_reliability(spark, medium_dir), jobs._usable_values(spark, medium_dir))):
        want = {}
        for key, group in by_group(given, "modality", "study", "site", "scan_type", "metric").items():
            people = defaultdict(lambda: defaultdict(list))
            for r in group:
                people[r["subject_id"]][r["session_id"]].append(r["measurement"])
            scans = {x for p in people.values() if len(p) > 1 for visit in p.values() for x in visit}
            visits = [[mean(v) for v in p.values()] for p in people.values() if len(p) > 1]
            a, n = len(visits), sum(map(len, visits))
            if a < 2 or len(scans) < 2:
                continue
            centre = sum(map(sum, visits)) / n
            b = sum(len(p) * (mean(p) - centre) ** 2 for p in visits) / (a - 1)
            w = sum((x - mean(p)) ** 2 for p in visits for x in p) / (n - a)
            k = (n - sum(len(p) ** 2 for p in visits) / n) / (a - 1)
            whole = b + (k - 1) * w
            want[key] = (a, n, pytest.approx(w ** 0.5, abs=1e-9),
                         pytest.approx((b - w) / whole, abs=1e-6) if whole else None)
        assert want and {tuple(r[:5]): tuple(r[5:]) for r in found.collect()} == want


def check_matches(found, moved):
    """``moved``: study, scan type, site, scan, person, group and motion of every usable scan."""
    controls = defaultdict(list)
    for study, kind, site, name, person, group, x in moved:
        if group == "Control":
            controls[study, kind, site].append((name, person, x))
    rows = {(r["study"], r["scan_type"], r["site"], r["bids_name"]): r for r in found.collect()}
    cases = [m for m in moved if m[5] == "Case"]
    assert len(cases) == len(rows) > 0
    for study, kind, site, name, person, _, x in cases:
        r = rows[study, kind, site, name]
        others = {n: y for n, p, y in controls[study, kind, site] if p != person}
        if others:
            assert r["fd_gap"] == min(abs(x - y) for y in others.values()) == abs(x - others[r["control_bids_name"]])
            assert r["control_fd_mean"] == others[r["control_bids_name"]]
        else:
            assert (r["control_bids_name"], r["control_fd_mean"], r["fd_gap"]) == (None, None, None)


@pytest.mark.parametrize("people", [1, 2, 3, 30])
def test_cases_get_the_nearest_control_of_another_person(spark, people):
    rng = random.Random(people)
    moved = [("S", "rest", site, f"scan{i}{site}", rng.choice([None, *map(str, range(people))]), rng.choice(["Case", "Control"]),
              rng.choice([0.0, 0.1, round(rng.random(), 3), 10 * rng.random(), -1.0]))
             for site in ("A", None) for i in range(150)]
    scans = spark.createDataFrame(
        [("bold", *m[:6], None, m[3], 1) for m in moved],
        "modality string, study string, scan_type string, site string, bids_name string, subject_id string, "
        "diagnosis string, exclusion string, file_name string, line_no long")
    bold = spark.createDataFrame([(m[3], 1, m[6]) for m in moved], "file_name string, line_no long, fd_mean double")
    check_matches(comparisons.motion_matched_controls(scans, bold.union(bold)), moved)


def test_matches_of_the_stored_scans(spark, medium_dir):
    moved = jobs._usable_values(spark, medium_dir).filter("modality = 'bold' and metric = 'fd_mean'").select(
        "study", "scan_type", "site", "bids_name", "subject_id", "diagnosis", "measurement").collect()
    check_matches(jobs.motion_matched_controls(spark, medium_dir), [tuple(m) for m in moved])


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def measured(spark):
    """Made-up long rows; only tables that a job asks to broadcast are."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    texts = ("modality", "study", "scan_type", "bids_name", "site", "subject_id", "session_id", "diagnosis", "new_id",
             "tool_version", "file_name", "metric")
    yield spark.range(40).select(*[F.expr("string(id % 2)").alias(c) for c in texts],
                                 F.expr("if(id < 0, '', null)").alias("fd_threshold"),
                                 F.expr("date_add(date'2020-01-01', int(id))").alias("date"),
                                 F.col("id").alias("line_no"), F.col("id").cast("double").alias("measurement"))
    spark.conf.set(name, before)


@pytest.mark.parametrize("job", [views.metric_box_cube, views.metric_outliers, models.site_harmonization])
def test_measurements_stay_in_place_for_group_statistics(measured, job):
    plan = _plan(job(measured))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("job, column", [(comparisons.metric_reliability, "session_id"),
                                         (comparisons.group_quality_difference, "diagnosis")])
def test_rows_used_twice_are_computed_once(measured, job, column):
    assert column not in _plan(job(measured))
