"""Comparisons of scan quality over the scans that group analysis can use.

They say whether cases and controls differ in quality, which metrics repeat
between visits, and which control scan moved most like each case scan.  All
start from the decisions of :func:`scanlake.plans.decisions.analysis_scan_set`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.config import stored_once
from scanlake.operators import stats
from scanlake.operators.relational import join_null_safe, unpivot_columns
from scanlake.plans.decisions import finite
from scanlake.plans.etl import metric_columns

SITE_KEYS = ("modality", "study", "scan_type", "site", "metric")
CASE, CONTROL = "Case", "Control"


def usable_values(scans: DataFrame, anat: DataFrame, bold: DataFrame) -> DataFrame:
    """The finite metrics of every usable scan's current copy, one row per metric.

    ``anat`` and ``bold`` are scan tables, with or without sessions; a row
    that stands there once per session counts once.
    """
    parts = []
    for modality, table in (("anat", anat), ("bold", bold)):
        metrics = metric_columns(table, modality)
        usable = scans.filter(F.col("exclusion").isNull() & (F.col("modality") == modality)).drop("exclusion")
        copies = table.select("file_name", "line_no", *metrics).dropDuplicates(["file_name", "line_no"])
        parts.append(unpivot_columns(usable.join(copies, ["file_name", "line_no"]), usable.columns, metrics))
    return finite(parts[0].unionByName(parts[1]))


def group_quality_difference(values: DataFrame) -> DataFrame:
    """Medians of case and control scans per site and metric, and how often a case scan has the larger value.

    ``case_higher`` is taken over all pairs of a case and a control scan, equal
    values counting half.  It follows from the rank sum of the case scans, so
    distinct values are counted and no pair is formed.
    """
    rows = values.filter(F.col("diagnosis").isin(CASE, CONTROL))
    # The counts serve both medians and the ranks, so they are written once.
    counts = stored_once(
        stats.numeric_values(rows, [*SITE_KEYS, "diagnosis"], "measurement")
        .groupBy(F.struct(*SITE_KEYS).alias("_group"), F.col("measurement").alias("_value"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("diagnosis") == CASE).alias("_cases"))
        .withColumn("_bucket", stats.bucket_of(F.col("_value"))), "values-of-sites")

    def medians(size: Column, n: str, median: str) -> DataFrame:
        side = counts.select("_group", "_value", "_bucket", size.alias("_rows")).filter("_rows > 0")
        return stats.quantiles_from_counts(side, (0.5,), (median,)).withColumnRenamed("n", n)

    groups = medians(F.col("_cases"), "cases", "case_median").join(
        medians(F.col("_rows") - F.col("_cases"), "controls", "control_median"), "_group")
    middle_rank = F.col("_smaller") + (F.col("_rows") + 1) / F.lit(2.0)
    ranks = stats.with_smaller(counts, stats.bucket_counts(counts)).groupBy("_group").agg(
        F.sum(F.col("_cases") * middle_rank).alias("rank_sum"))
    cases = F.col("cases").cast("double")
    return groups.join(ranks, "_group").select(
        "_group.*", "cases", "controls", "case_median", "control_median",
        ((F.col("rank_sum") - cases * (cases + 1) / 2) / (cases * F.col("controls"))).alias("case_higher"))


def metric_reliability(values: DataFrame) -> DataFrame:
    """Intraclass correlation of each metric between the visits of a participant.

    A visit's value is the mean of its scans.  Participants with one visit
    say nothing about repetition and are left out, as are metrics with one
    value throughout.  The correlation is null where all visits have the same mean.
    """
    keys = ["modality", "study", "site", "scan_type", "metric"]
    visits = values.groupBy(*keys, "subject_id", "session_id").agg(
        F.avg("measurement").alias("v"), F.min("measurement").alias("low"), F.max("measurement").alias("high"))
    people = stored_once(visits.groupBy(*keys, "subject_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), (F.var_pop("v") * F.count(F.lit(1))).alias("within"),
        F.min("low").alias("low"), F.max("high").alias("high")).filter("n > 1"), "visits-of-people")
    groups = people.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("participants"), F.sum("n").alias("visits"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("centre"),
        F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum("within").alias("within"),
        F.min("low").alias("low"), F.max("high").alias("high")).filter("participants > 1 and low < high")
    # Distances from the group's mean are squared only once it is known, which keeps them exact.
    off = F.col("mean") - F.col("centre")
    between = join_null_safe(people.select(*keys, "n", "mean"), groups.select(*keys, "centre"), keys) \
        .groupBy(*keys).agg(F.sum(F.col("n") * off * off).alias("between"))
    b = F.col("between") / (F.col("participants") - 1)
    w = F.col("within") / (F.col("visits") - F.col("participants"))
    k = (F.col("visits") - F.col("squares") / F.col("visits")) / (F.col("participants") - 1)
    return join_null_safe(groups, between, keys).select(
        *keys, "participants", "visits", F.sqrt(w).alias("within_sd"),
        F.try_divide(b - w, b + (k - 1) * w).alias("reliability"))


COHORT = ("study", "scan_type", "site")


def _with_last_controls(rows: DataFrame, parts: list[str], order: list[str | Column]) -> DataFrame:
    """Adds ``last``, the control before each row, and ``other``, the last one of somebody else than ``last``."""
    in_order = Window.partitionBy(*parts).orderBy(*order)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    last, control = F.col("last"), F.col("control")
    # Where the controls of one person end and those of another begin.
    change = F.when(control.isNotNull() & ~control.subject_id.eqNullSafe(last.subject_id), last)
    return rows.withColumn("last", F.last("control", ignorenulls=True).over(earlier)) \
        .withColumn("change", change) \
        .withColumn("other", F.last("change", ignorenulls=True).over(
            in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def _nearest_below(scans: DataFrame, motion: Column) -> DataFrame:
    """Each case scan with the control scan of another person whose ``motion`` is the largest not above its own.

    Scans are cut into ranges of motion, so that a large site is spread over
    many tasks.  A range takes along the last controls of the ranges below it:
    one each of two people, as one of them may be the case itself.
    """
    rows = scans.select(*COHORT, "subject_id", "bids_name", "diagnosis", motion.alias("x"),
                        stats.bucket_of(motion).alias("range"))
    me = F.struct("x", "bids_name", "subject_id")
    cohort = list(COHORT)
    rows = rows.select("*", F.when(F.col("diagnosis") == CONTROL, me).alias("control"))
    tops = rows.filter("control is not null").groupBy(*cohort, "range", "subject_id").agg(F.max("control").alias("control"))
    top_two = tops.withColumn("place", F.row_number().over(
        Window.partitionBy(*cohort, "range").orderBy(F.desc("control")))).filter("place <= 2")
    # A range's own row without a control sorts before its controls and so sees only earlier ranges.
    starts = rows.filter(F.col("diagnosis") == CASE).select(*cohort, "range").distinct() \
        .withColumn("control", F.lit(None).cast(top_two.schema["control"].dataType))
    carried = _with_last_controls(top_two.select(*cohort, "range", "control").unionByName(starts), cohort,
                                  ["range", "control"]).filter("control is null") \
        .select(*cohort, "range", F.explode(F.array_compact(F.array("last", "other"))).alias("control")) \
        .withColumn("x", F.col("control.x"))
    # At equal motion, controls come first.
    near = _with_last_controls(rows.unionByName(carried, allowMissingColumns=True), [*cohort, "range"],
                               ["x", F.col("control").isNull(), "control"]).filter(F.col("diagnosis") == CASE)
    own = F.col("last.subject_id").eqNullSafe(F.col("subject_id"))
    return near.select(*cohort, "bids_name", F.when(own, F.col("other")).otherwise(F.col("last")).alias("match"))


def motion_matched_controls(scans: DataFrame, bold: DataFrame) -> DataFrame:
    """The control scan closest in head motion to each usable functional case scan, at the same site.

    Nobody is matched with themselves, and a control scan may serve several
    cases.  A case without any candidate has nulls.
    """
    usable = scans.filter("exclusion is null and modality = 'bold'")
    copies = bold.select("file_name", "line_no", F.col("fd_mean").cast("double").alias("fd_mean")) \
        .dropDuplicates(["file_name", "line_no"])
    moved = usable.join(copies, ["file_name", "line_no"]).filter(
        (F.abs("fd_mean") < float("inf")) & F.col("diagnosis").isin(CASE, CONTROL))
    below = _nearest_below(moved, F.col("fd_mean"))
    above = _nearest_below(moved, -F.col("fd_mean")).withColumn("match", F.col("match").withField("x", -F.col("match.x")))
    cases = moved.filter(F.col("diagnosis") == CASE).select(*COHORT, "bids_name", "fd_mean")
    matches = join_null_safe(cases, below.unionByName(above), [*COHORT, "bids_name"])
    gap = F.abs(F.col("fd_mean") - F.col("match.x"))
    return matches.groupBy("study", "scan_type", "bids_name", "site", "fd_mean").agg(
        F.min(F.when(F.col("match").isNotNull(), F.struct(gap.alias("gap"), "match"))).alias("best")).select(
        "study", "scan_type", "bids_name", "site", "fd_mean", F.col("best.match.bids_name").alias("control_bids_name"),
        F.col("best.match.x").alias("control_fd_mean"), F.col("best.gap").alias("fd_gap"))
