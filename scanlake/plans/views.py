"""The interactive queries: facets, metric slices, extracts and distributions.

A user narrows a cohort step by step (study, site, group, modality, scan
type, metric); each step is a facet query over the cleaned tables.  The
chosen cohort then feeds a metric slice (long rows of one metric), box
statistics per site, labelled points, a timeline, the wide extracts and a
cohort summary.

The queries are defined on the long metric table, but they are planned on
the wide scan tables: selections are applied before the reshape and only
the requested metric is unpivoted, so a slice reads one metric column and
the filters reach the Parquet scans.  Facets and cohort counts do not need
the reshape at all, since every scan row yields at least one long row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlake.functions.expressions import point_label
from scanlake.functions.predicates import filter_members, is_member, is_number
from scanlake.operators.relational import (
    browse_page,
    front_columns,
    join_null_safe,
    matching_rows,
    numbered,
)
from scanlake.operators.stats import box_stats, percent_ranks
from scanlake.plans import etl
from scanlake.profile import (
    ANAT_EXTRACT_FRONT,
    BOLD_EXTRACT_FRONT,
    CATEGORY_COLUMNS,
    DEFAULT_THRESHOLD,
)

STANDARD_THRESHOLDS = (None, DEFAULT_THRESHOLD)


def _scans_union(anat: DataFrame, bold: DataFrame, cols: Sequence[str]) -> DataFrame:
    return anat.select(*cols).unionByName(bold.select(*cols))


# --------------------------------------------------------------------------
# Facets
# --------------------------------------------------------------------------

def facet_studies(anat: DataFrame, bold: DataFrame) -> DataFrame:
    return _scans_union(anat, bold, ["study"]).distinct()


def facet_sites(anat: DataFrame, bold: DataFrame, studies: Sequence) -> DataFrame:
    rows = _scans_union(anat, bold, ["study", "site"])
    return filter_members(rows, {"study": studies}).select("site").distinct()


def facet_groups(anat: DataFrame, bold: DataFrame, studies: Sequence, sites: Sequence) -> DataFrame:
    rows = _scans_union(anat, bold, ["study", "site", "diagnosis"])
    return filter_members(rows, {"study": studies, "site": sites}).select("diagnosis").distinct()


def facet_scan_types(anat: DataFrame, bold: DataFrame, studies: Sequence, sites: Sequence,
                     groups: Sequence, modality: str) -> DataFrame:
    rows = _scans_union(anat, bold, ["study", "site", "diagnosis", "modality", "scan_type"])
    sel = filter_members(rows, {"study": studies, "site": sites, "diagnosis": groups})
    return sel.filter(F.col("modality") == modality).select("scan_type").distinct()


def facet_metrics(anat: DataFrame, bold: DataFrame, modality: str) -> DataFrame:
    """The metric names of a modality's range, when the modality has any rows.

    Only the existence of one row is checked (a limit that stops the scan
    early); the names come from the table's metric range.
    """
    parts = []
    for scans, mod in ((anat, "anat"), (bold, "bold")):
        names = etl.metric_columns(scans, mod)
        present = scans.filter(F.col("modality") == modality).select(F.lit(1).alias("_one")).limit(1)
        parts.append(present.select(F.explode(F.array(*[F.lit(n) for n in names])).alias("metric")))
    return parts[0].unionByName(parts[1]).distinct()


# --------------------------------------------------------------------------
# Metric slice and what is drawn from it
# --------------------------------------------------------------------------

def _cohort(scans: DataFrame, studies, sites, groups, scan_types) -> DataFrame:
    return filter_members(scans, {"study": studies, "site": sites, "diagnosis": groups,
                                  "scan_type": scan_types})


def metric_slice(anat: DataFrame, bold: DataFrame, studies: Sequence, sites: Sequence,
                 groups: Sequence, modality: str, scan_types: Sequence, metric: str,
                 thresholds: Sequence = STANDARD_THRESHOLDS) -> DataFrame:
    """Long rows of one metric for a cohort, modality and scan types.

    Rows pass when their threshold is null (anatomical rows, unknown
    threshold files) or the default threshold.
    """
    a = _cohort(anat, studies, sites, groups, scan_types).filter(F.col("modality") == modality)
    b = _cohort(bold, studies, sites, groups, scan_types).filter(
        (F.col("modality") == modality) & is_member("fd_threshold", thresholds))
    if not is_member_literal(None, thresholds):
        a = a.limit(0)
    long = etl.long_metric_table(a, b, [metric])
    return long.filter(F.col("metric") == metric)


def is_member_literal(value, values: Sequence) -> bool:
    return any(v is None for v in values) if value is None else value in values


def metric_distribution(slice_rows: DataFrame) -> DataFrame:
    """Box statistics of a slice per (study, site)."""
    return box_stats(slice_rows, ["study", "site"], "measurement")


def metric_points(slice_rows: DataFrame) -> DataFrame:
    """The slice's plotted points with a readable label."""
    pts = slice_rows.filter(is_number("measurement"))
    return pts.select("study", "site", "new_id", "diagnosis", "metric", "measurement",
                      point_label("new_id", "diagnosis", "metric", "measurement").alias("label"))


def metric_timeline(slice_rows: DataFrame) -> DataFrame:
    """The slice's points by scan date, rows without date or value dropped."""
    pts = slice_rows.filter(is_number("measurement") & F.col("date").isNotNull())
    return pts.select("study", "date", "measurement", "new_id", "diagnosis", "metric",
                      point_label("new_id", "diagnosis", "metric", "measurement").alias("label"))


def metric_points_sample(points: DataFrame, k: int = 200, seed: int = 17) -> DataFrame:
    """At most ``k`` points per (study, site), each row equally likely.

    Rows get a random key and the ``k`` smallest keys per group are kept.
    The rank filter plans as a per-partition top-k before the shuffle, so
    each group sends at most ``k`` rows per input partition to its task.
    """
    keyed = points.withColumn("_r", F.rand(seed))
    w = Window.partitionBy("study", "site").orderBy("_r")
    return keyed.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= k) \
        .drop("_r", "_k")


# --------------------------------------------------------------------------
# Extracts
# --------------------------------------------------------------------------

def anat_extract(anat: DataFrame, studies, sites, groups, scan_types) -> DataFrame:
    return front_columns(_cohort(anat, studies, sites, groups, scan_types), ANAT_EXTRACT_FRONT)


def bold_extract(bold: DataFrame, studies, sites, groups, scan_types) -> DataFrame:
    return front_columns(_cohort(bold, studies, sites, groups, scan_types), BOLD_EXTRACT_FRONT)


BROWSE_COLUMNS = ("study", "site", "diagnosis", "subject_id", "session_id", "date", "modality",
                  "scan_type", "run_id", "bids_name", "cjv", "wm2max", "tool_version",
                  "file_name", "line_no", "inserted_at", "new_id")


def extract_browse_page(extract: DataFrame, search: str = "SES-02", sort_col: str = "bids_name",
                        page_size: int = 10, page: int = 2, ascending: bool = True) -> DataFrame:
    """One page of an extract's rows matching a search, as a table viewer shows it."""
    page_rows = browse_page(extract, search, sort_col, page_size, page,
                            tie_breakers=("file_name", "line_no", "inserted_at"),
                            ascending=ascending)
    return page_rows.select("position", *BROWSE_COLUMNS)


def extract_browse(extract: DataFrame, search: str = "SES-02", sort_col: str = "bids_name") -> DataFrame:
    """All rows of an extract that match a search, with their ``position`` in the sorted order.

    Positions come from a range-partitioned sort: each partition numbers its
    own rows after the rows of the partitions before it.
    """
    order = [sort_col] + [c for c in ("file_name", "line_no", "date", "diagnosis", "scanner", "inserted_at",
                                      "new_id") if c != sort_col]
    return numbered(matching_rows(extract, search), order)


def threshold_comparison(bold_rows: DataFrame, metric: str = "fd_num") -> DataFrame:
    """Box statistics of a motion metric per threshold, site and study."""
    if metric not in ("fd_num", "fd_perc"):
        bold_rows = bold_rows.limit(0)
        metric = "fd_num"
    return box_stats(bold_rows, ["fd_threshold", "site", "study"], metric)


# --------------------------------------------------------------------------
# Whole-table summaries
# --------------------------------------------------------------------------

def standard_threshold_rows(long: DataFrame) -> DataFrame:
    return long.filter(is_member("fd_threshold", STANDARD_THRESHOLDS))


def box_stats_by_scanner_version(long: DataFrame) -> DataFrame:
    return box_stats(standard_threshold_rows(long),
                     ["modality", "metric", "scanner", "tool_version"], "measurement")


CUBE_KEYS = ("modality", "scan_type", "metric", "study", "site", "diagnosis")
OUTLIER_KEYS = ("modality", "scan_type", "metric", "study", "site")


def metric_box_cube(long: DataFrame) -> DataFrame:
    return box_stats(standard_threshold_rows(long), list(CUBE_KEYS), "measurement")


def metric_outliers(long: DataFrame) -> DataFrame:
    """Long rows beyond the whiskers of their (modality, scan type, metric, study, site)."""
    rows = standard_threshold_rows(long)
    boxes = box_stats(rows, list(OUTLIER_KEYS), "measurement").select(
        *OUTLIER_KEYS, "lower_whisker", "upper_whisker")
    joined = join_null_safe(rows.filter(is_number("measurement")), F.broadcast(boxes), list(OUTLIER_KEYS))
    m = F.col("measurement")
    return joined.filter((m < F.col("lower_whisker")) | (m > F.col("upper_whisker"))).select(
        *OUTLIER_KEYS, "bids_name", "file_name", "line_no", "new_id", "diagnosis",
        "measurement", "lower_whisker", "upper_whisker")


def scan_metric_percentiles(long: DataFrame) -> DataFrame:
    rows = standard_threshold_rows(long).select(
        *OUTLIER_KEYS, "bids_name", "file_name", "line_no", "new_id", "measurement")
    ranked = percent_ranks(rows, list(OUTLIER_KEYS), "measurement")
    return ranked.select(*OUTLIER_KEYS, "bids_name", "file_name", "line_no", "new_id",
                         "measurement", "pct_rank")


def cohort_summary_cube(anat: DataFrame, bold: DataFrame) -> DataFrame:
    """Participants per modality, scan type, study, site, group and visit."""
    cols = ["modality", "scan_type", "study", "site", "subject_id", "session_id", "diagnosis"]
    distinct = _scans_union(anat, bold, cols).distinct()
    return distinct.groupBy("modality", "scan_type", "study", "site", "diagnosis", "session_id") \
        .agg(F.count(F.lit(1)).alias("participants"))


def cohort_summary(anat: DataFrame, bold: DataFrame, studies, sites, groups, modality,
                   scan_types) -> DataFrame:
    """Distinct participants scanned per study, site, group and visit of a cohort."""
    cols = ["modality", "scan_type", "study", "site", "subject_id", "session_id", "diagnosis"]
    rows = _scans_union(anat, bold, cols).filter(F.col("modality") == modality)
    rows = filter_members(rows, {"study": studies, "site": sites, "diagnosis": groups,
                                 "scan_type": scan_types})
    counted = rows.select("study", "site", "subject_id", "session_id", "diagnosis").distinct() \
        .groupBy("study", "site", "diagnosis", "session_id").agg(F.count(F.lit(1)).alias("n"))
    return counted.select(
        F.col("study").alias("Study"), F.col("site").alias("Site"),
        F.col("diagnosis").alias("Group"), F.col("session_id").alias("Visit"),
        F.col("n").alias("Total Number Scanned"),
    ).orderBy(F.asc_nulls_last("Study"), F.asc_nulls_last("Group"), F.asc_nulls_last("Site"),
              F.asc_nulls_last("Visit"))


# --------------------------------------------------------------------------
# Category levels
# --------------------------------------------------------------------------

def category_levels(anat: DataFrame, bold: DataFrame) -> DataFrame:
    """Number each category value of the long table by its first appearance.

    Long rows are ordered anatomical first, then by file name, line number
    and the metric's position in its range.  Every scan row yields its first
    metric first, so the first appearance of a non-metric value is found on
    the wide rows (metric position 1); metric names first appear on the
    first row of their modality.  Each column reduces to one row per value
    with a partial aggregate, so only the distinct values are ranked.
    """
    firsts = []
    for scans, rank, modality in ((anat, 0, "anat"), (bold, 1, "bold")):
        cells = [F.struct(F.lit(c).alias("column_name"),
                          (F.col(c) if c in scans.columns and c != "metric" else F.lit(None)).cast("string").alias("value"))
                 for c in CATEGORY_COLUMNS]
        row = F.struct(F.lit(rank).alias("modality"), "file_name", "line_no")
        first = scans.select(row.alias("row"), F.inline(F.array(*cells))) \
            .filter(F.col("value").isNotNull() | (F.col("column_name") == "metric")) \
            .groupBy("column_name", "value").agg(F.min("row").alias("row"))
        # All metric names appear on the first row, in the order of their columns.
        metrics = F.array(*[F.struct(F.lit(m).alias("value"), F.lit(i).alias("place"))
                            for i, m in enumerate(etl.metric_columns(scans, modality))])
        itself = F.array(F.struct("value", F.lit(0).alias("place")))
        firsts.append(first.select("column_name", "row", F.inline(
            F.when(F.col("column_name") == "metric", metrics).otherwise(itself))))
    found = firsts[0].union(firsts[1]).groupBy("column_name", "value").agg(
        F.min(F.struct("row", "place")).alias("first"))
    order = Window.partitionBy("column_name").orderBy("first", "value")
    return found.select("column_name", "value", F.row_number().over(order).cast("long").alias("level"))
