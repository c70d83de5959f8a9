"""Throughput, stability and overview reports over the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlake.functions.predicates import is_number
from scanlake.operators.stats import approx_quantiles, exact_quantiles, histograms
from scanlake.plans.views import standard_threshold_rows


def _both_scans(anat: DataFrame, bold: DataFrame, cols) -> DataFrame:
    return anat.select(*cols).unionByName(bold.select(*cols))


def monthly_scan_counts(anat: DataFrame, bold: DataFrame) -> DataFrame:
    """Scans, participants and visits per study, site, modality and calendar month."""
    rows = _both_scans(anat, bold, ["study", "site", "modality", "date", "bids_name",
                                    "subject_id", "new_id"]).filter(F.col("date").isNotNull())
    rows = rows.withColumn("month", F.trunc("date", "month"))
    return rows.groupBy("study", "site", "modality", "month").agg(
        F.count_distinct("bids_name").alias("scans"),
        F.count_distinct("subject_id").alias("participants"),
        F.count_distinct("new_id").alias("visits"))


def phantom_monthly_medians(long: DataFrame, group: str = "Travelling Phantom") -> DataFrame:
    """Median and count per site, modality, metric and month of phantom scans."""
    rows = standard_threshold_rows(long).filter(
        (F.col("diagnosis") == group) & F.col("date").isNotNull() & is_number("measurement"))
    rows = rows.withColumn("month", F.trunc("date", "month"))
    med = exact_quantiles(rows, ["site", "modality", "metric", "month"], "measurement",
                          [0.5], ["median"])
    return med.select("site", "modality", "metric", "month", F.col("n").cast("long").alias("n"),
                      "median")


def participant_scan_history(anat: DataFrame, bold: DataFrame) -> DataFrame:
    """First and last scan date, visits and scans of each modality per participant."""
    cols = ["study", "site", "subject_id", "date", "session_id", "bids_name"]
    rows = anat.select(*cols, F.lit(0).alias("_t")).unionByName(
        bold.select(*cols, F.lit(1).alias("_t")))
    return rows.groupBy("study", "site", "subject_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("session_id").alias("visits"),
        F.count_distinct(F.when(F.col("_t") == 0, F.col("bids_name"))).alias("anat_scans"),
        F.count_distinct(F.when(F.col("_t") == 1, F.col("bids_name"))).alias("bold_scans"))


def visit_intervals(sessions: DataFrame) -> DataFrame:
    """Days between a participant's consecutive visits.

    The window is per participant, whose visits are few; the visit key
    breaks ties between visits with the same visit text.
    """
    visits = sessions.groupBy("new_id").agg(
        F.min("study").alias("study"), F.min("site").alias("site"),
        F.min("participant_id").alias("participant_id"), F.min("visit").alias("visit"),
        F.max("date").alias("visit_date")).filter(F.col("visit_date").isNotNull())
    w = Window.partitionBy("study", "site", "participant_id").orderBy(
        F.asc_nulls_last("visit"), F.asc("new_id"))
    return visits.select(
        "study", "site", "participant_id", "visit", "new_id", "visit_date",
        F.datediff("visit_date", F.lag("visit_date").over(w)).cast("int").alias("days_since_previous"))


def metric_histograms(long: DataFrame, bins: int = 20) -> DataFrame:
    """Fixed-bin histograms of every metric per study and site."""
    return histograms(standard_threshold_rows(long), ["modality", "metric"],
                      ["modality", "metric", "study", "site"], "measurement", bins)


def approx_subject_counts(anat: DataFrame, bold: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct participants per study, site and modality (HyperLogLog++)."""
    rows = _both_scans(anat, bold, ["study", "site", "modality", "subject_id"])
    return rows.groupBy("study", "site", "modality").agg(
        F.approx_count_distinct("subject_id", rsd).cast("long").alias("participants"))


def approx_metric_quartiles(long: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of every metric per study and site within a small rank error."""
    q = approx_quantiles(standard_threshold_rows(long), ["modality", "metric", "study", "site"],
                         "measurement", [0.25, 0.5, 0.75], ["q1", "median", "q3"], accuracy)
    return q.select("modality", "metric", "study", "site", F.col("n").cast("long").alias("n"),
                    "q1", "median", "q3")
