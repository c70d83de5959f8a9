"""One function per job, each taking a Spark session and the folder of inputs.

These are the entry points a scheduler or notebook calls.  Each reads the
raw inputs it needs from ``folder`` (Parquet tables named
``enrolment_records``, ``session_logs``, ``anat_metrics`` and
``bold_metrics``), runs the pipeline lazily and returns the result as a
DataFrame.  Selections use the defaults of :mod:`scanlake.profile` unless
given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.config import run_folder, shared_dir
from scanlake.operators.relational import sort_by_levels
from scanlake.plans import audits, comparisons, decisions, etl, loads, models, reports, views
from scanlake.plans.workload import Workload, open_workload
from scanlake.profile import Selection
from scanlake.sources import tables, text
from scanlake.streaming import jobs as streams


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read back."""
    path = run_folder(df.sparkSession, name, stable=False)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# --------------------------------------------------------------------------
# Cleaning pipeline
# --------------------------------------------------------------------------

def registry_table(spark: SparkSession, folder: str) -> DataFrame:
    """The registry export as one keyed, labelled row per record."""
    return _written(open_workload(spark, folder).registry, "registry_table")


def session_id_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct logged session id split into its parts and visit key."""
    w = open_workload(spark, folder)
    return etl.split_session_ids(w.logs).select(
        "subject_id", "study_raw", "site", "participant_id", "visit", "session", "new_id").distinct()


def latest_session_per_visit(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent logged session of each visit, ties kept, before any join."""
    return etl.latest_sessions(open_workload(spark, folder).logs)


def session_table(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned session table."""
    return _written(open_workload(spark, folder).sessions, "session_table")


def bids_name_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct scan name of both metric inputs split into its parts."""
    w = open_workload(spark, folder)
    names = w.anat_raw.select("bids_name").union(w.bold_raw.select("bids_name")).distinct()
    parts = etl.scan_name_parts(with_task=True)
    return (names.withColumns(parts).withColumns({
        "site": etl.slice_fixed_width("full_subject_id", 1, 3),
        "subject_id": etl.slice_fixed_width("full_subject_id", 4, 10)})
        .select("bids_name", "full_subject_id", "session_id", "acquisition", "run_num", "task",
                "site", "subject_id"))


def anat_scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Anatomical metric rows joined to their sessions."""
    return _written(open_workload(spark, folder).anat_scans, "anat_scan_table")


def bold_scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Functional metric rows joined to their sessions."""
    return _written(open_workload(spark, folder).bold_scans, "bold_scan_table")


def long_metric_table(spark: SparkSession, folder: str) -> DataFrame:
    """Both scan tables reshaped to one row per scan row and metric."""
    return _written(open_workload(spark, folder).measurements, "long_metric_table")


# --------------------------------------------------------------------------
# Facets: the cascading choices of the interactive view
# --------------------------------------------------------------------------

def facet_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Every study with scans."""
    w = open_workload(spark, folder)
    return views.facet_studies(*w.unlinked_scans)


def facet_sites(spark: SparkSession, folder: str, studies=("SPINS", "OPT")) -> DataFrame:
    """Sites with scans in the chosen studies (harmonised codes)."""
    w = open_workload(spark, folder)
    return views.facet_sites(*w.unlinked_scans, studies)


def facet_groups(spark: SparkSession, folder: str, studies=("SPINS", "OPT", "CLZ"),
                 sites=("CMH", "ZHH", "CMP", "ZHP")) -> DataFrame:
    """Participant groups at the chosen studies and sites."""
    w = open_workload(spark, folder)
    return views.facet_groups(w.anat_scans, w.bold_scans, studies, sites)


def facet_scan_types(spark: SparkSession, folder: str, studies=("SPINS",), sites=("CMH", "ZHH"),
                     groups=("Case", "Control"), modality: str = "bold") -> DataFrame:
    """Scan types (anatomical) or tasks (functional) of the chosen cohort."""
    w = open_workload(spark, folder)
    return views.facet_scan_types(w.anat_scans, w.bold_scans, studies, sites, groups, modality)


def facet_metrics(spark: SparkSession, folder: str, modality: str = "anat") -> DataFrame:
    """Quality metrics available for a modality."""
    w = open_workload(spark, folder)
    return views.facet_metrics(*w.unlinked_scans, modality)


# --------------------------------------------------------------------------
# Metric views of a cohort
# --------------------------------------------------------------------------

def _slice(spark: SparkSession, folder: str, sel: Selection) -> DataFrame:
    w = open_workload(spark, folder)
    return views.metric_slice(w.anat_scans, w.bold_scans, sel.studies, sel.sites, sel.groups,
                              sel.modality, sel.scan_types, sel.metric, sel.thresholds)


def metric_slice(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    """Long rows of one metric for the chosen cohort at the default motion threshold."""
    return _slice(spark, folder, selection)


def metric_distribution(spark: SparkSession, folder: str,
                        selection: Selection = Selection()) -> DataFrame:
    """Box statistics of the slice per study and site."""
    return views.metric_distribution(_slice(spark, folder, selection))


def metric_points(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    """The slice's labelled points."""
    return views.metric_points(_slice(spark, folder, selection))


def metric_timeline(spark: SparkSession, folder: str,
                    selection: Selection = Selection()) -> DataFrame:
    """The slice's points over scan dates."""
    return views.metric_timeline(_slice(spark, folder, selection))


def metric_points_sample(spark: SparkSession, folder: str, k: int = 200,
                         selection: Selection = Selection()) -> DataFrame:
    """At most ``k`` labelled points per study and site, sampled uniformly."""
    return views.metric_points_sample(views.metric_points(_slice(spark, folder, selection)), k)


ANAT_EXTRACT_DEFAULT = dict(studies=("SPINS",), sites=("CMH", "ZHH", "MRC"),
                            groups=("Case", "Control"), scan_types=("T1w", "T2w"))
BOLD_EXTRACT_DEFAULT = dict(studies=("SPINS", "OPT"), sites=("CMH", "ZHH", "CMP"),
                            groups=("Case", "Control", "Pilot"), scan_types=("rest", "nback"))


def anat_extract(spark: SparkSession, folder: str, **selection) -> DataFrame:
    """Wide anatomical rows of a cohort, identifying columns first."""
    sel = {**ANAT_EXTRACT_DEFAULT, **selection}
    return views.anat_extract(open_workload(spark, folder).anat_scans, **sel)


def bold_extract(spark: SparkSession, folder: str, **selection) -> DataFrame:
    """Wide functional rows of a cohort at every threshold, identifying columns first."""
    sel = {**BOLD_EXTRACT_DEFAULT, **selection}
    return views.bold_extract(open_workload(spark, folder).bold_scans, **sel)


def extract_browse_page(spark: SparkSession, folder: str, search: str = "SES-02",
                        sort_col: str = "bids_name", page_size: int = 10,
                        page: int = 2) -> DataFrame:
    """One page of the anatomical extract as a table viewer shows it."""
    return views.extract_browse_page(anat_extract(spark, folder), search, sort_col, page_size, page)


def bold_extract_browse(spark: SparkSession, folder: str, search: str = "SES-02",
                        sort_col: str = "bids_name") -> DataFrame:
    """All functional extract rows that match a search, numbered in order."""
    return views.extract_browse(bold_extract(spark, folder), search, sort_col)


def threshold_comparison(spark: SparkSession, folder: str, metric: str = "fd_num") -> DataFrame:
    """Box statistics of a motion metric per threshold, site and study."""
    return views.threshold_comparison(bold_extract(spark, folder), metric)


def cohort_summary(spark: SparkSession, folder: str, selection: Selection = Selection(),
                   by_level: bool = False) -> DataFrame:
    """Distinct participants scanned per study, site, group and visit of a cohort.

    Sorted by text or, with ``by_level``, by the first appearance of each study, group and site.
    """
    w = open_workload(spark, folder)
    s = selection
    summary = views.cohort_summary(w.anat_scans, w.bold_scans, s.studies, s.sites, s.groups,
                                   s.modality, s.scan_types)
    if not by_level:
        return summary
    return sort_by_levels(summary, views.category_levels(w.anat_scans, w.bold_scans),
                          {"Study": "study", "Group": "diagnosis", "Site": "site", "Visit": None})


def cohort_summary_by_level(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    """The cohort summary as users see it: studies, groups and sites in the order of their first appearance."""
    return cohort_summary(spark, folder, selection, by_level=True)


# --------------------------------------------------------------------------
# Whole-table summaries over the long table
# --------------------------------------------------------------------------

def category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """First-appearance numbering of the seven category columns."""
    w = open_workload(spark, folder)
    return views.category_levels(w.anat_scans, w.bold_scans)


def box_stats_by_scanner_version(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of every metric per scanner and tool version."""
    return views.box_stats_by_scanner_version(open_workload(spark, folder).measurements)


def metric_box_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics for every modality, scan type, metric, study, site and group."""
    return views.metric_box_cube(open_workload(spark, folder).measurements)


def metric_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Long rows beyond the whiskers of their distribution."""
    return views.metric_outliers(open_workload(spark, folder).measurements)


def scan_metric_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each scan's metric value as a percent rank within its distribution."""
    return views.scan_metric_percentiles(open_workload(spark, folder).measurements)


def cohort_summary_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Participant counts for every modality, scan type, study, site, group and visit."""
    w = open_workload(spark, folder)
    return views.cohort_summary_cube(w.anat_scans, w.bold_scans)


# --------------------------------------------------------------------------
# Data-management audits
# --------------------------------------------------------------------------

def scans_without_session(spark: SparkSession, folder: str) -> DataFrame:
    """Metric rows whose scan matches no logged session."""
    w = open_workload(spark, folder)
    return audits.scans_without_session(w.anat_scans, w.bold_scans)


def sessions_without_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sessions for which no metric row exists."""
    w = open_workload(spark, folder)
    return audits.sessions_without_scans(w.sessions, w.anat_scans, w.bold_scans)


def registry_session_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """First visits only in the registry or only in the archive."""
    w = open_workload(spark, folder)
    return audits.registry_session_mismatch(w.registry, w.sessions)


def repeated_scan_names(spark: SparkSession, folder: str) -> DataFrame:
    """Scans processed more than once into the same kind of file, and whether copies differ."""
    w = open_workload(spark, folder)
    return audits.repeated_scan_names(w.anat_raw, w.bold_raw)


def visit_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Anatomical and functional scans delivered per visit."""
    w = open_workload(spark, folder)
    return audits.visit_completeness(w.sessions, w.anat_scans, w.bold_scans)


def group_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Registry label, final group and deciding rule per visit."""
    w = open_workload(spark, folder)
    return audits.group_rule_audit(etl.sessions_detailed(w.logs, w.registry_raw))


def date_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Visits whose latest logged date was a placeholder, with the repaired date."""
    w = open_workload(spark, folder)
    return audits.date_repair_audit(etl.sessions_detailed(w.logs, w.registry_raw))


def session_fanout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Visits with several cleaned session rows and the extra scan rows they cause."""
    w = open_workload(spark, folder)
    return audits.session_fanout_report(w.sessions, w.registry, w.anat_scans, w.bold_scans)


def session_id_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Session log rows set aside with the reason."""
    return _written(audits.session_id_quarantine(open_workload(spark, folder).logs), "session_id_quarantine")


def late_session_arrivals(spark: SparkSession, folder: str, lag_days: int = 30) -> DataFrame:
    """Sessions archived more than ``lag_days`` after the scan."""
    return audits.late_session_arrivals(open_workload(spark, folder).logs, lag_days)


def scan_flag_report(spark: SparkSession, folder: str) -> DataFrame:
    """One line per delivered scan row with linkage, outlier and motion flags."""
    w = open_workload(spark, folder)
    outliers = views.metric_outliers(w.measurements)
    return audits.scan_flag_report(w.anat_scans, w.bold_scans, outliers)


def motion_threshold_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Motion counts at 0.2 and 0.5 mm side by side per batch folder and scan."""
    return audits.motion_threshold_pairs(open_workload(spark, folder).bold_raw)


def high_motion_scans(spark: SparkSession, folder: str, cutoff: float = 50.0) -> DataFrame:
    """Functional scans whose high-motion share at 0.2 mm exceeds the cut-off."""
    return audits.high_motion_scans(open_workload(spark, folder).bold_scans, cutoff)


# --------------------------------------------------------------------------
# What can be analysed together
# --------------------------------------------------------------------------

def analysis_scan_set(spark: SparkSession, folder: str) -> DataFrame:
    """Whether group analysis can use each scan, and the reason if not.

    Also writes the metrics of the usable scans, one table per modality, and
    the excluded scans beside the decisions.
    """
    w = open_workload(spark, folder)
    scans = _written(decisions.analysis_scan_set(w.anat_scans, w.bold_scans), "analysis/decisions")
    usable = scans.filter("exclusion is null").select("file_name", "line_no")
    for name, table in (("anat", w.anat_scans), ("bold", w.bold_scans)):
        _written(table.join(usable, ["file_name", "line_no"], "left_semi"), f"analysis/usable_{name}")
    _written(scans.filter("exclusion is not null"), "analysis/excluded")
    return scans


def tool_version_effect(spark: SparkSession, folder: str) -> DataFrame:
    """The same scans under two versions of the quality tool, metric by metric."""
    return decisions.tool_version_effect(etl.long_metric_table(*open_workload(spark, folder).unlinked_scans))


def metric_step_changes(spark: SparkSession, folder: str) -> DataFrame:
    """When each site's metrics most likely shifted, and how strongly."""
    return decisions.metric_step_changes(open_workload(spark, folder).measurements)


def _usable_values(spark: SparkSession, folder: str) -> DataFrame:
    w = open_workload(spark, folder)
    return comparisons.usable_values(decisions.analysis_scan_set(w.anat_scans, w.bold_scans), *w.unlinked_scans)


def group_quality_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Whether cases and controls differ in scan quality, per site and metric."""
    return comparisons.group_quality_difference(_usable_values(spark, folder))


def metric_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """How well each metric repeats between visits of the same participant."""
    return comparisons.metric_reliability(_usable_values(spark, folder))


def motion_matched_controls(spark: SparkSession, folder: str) -> DataFrame:
    """The control scan closest in head motion to every usable functional case scan."""
    w = open_workload(spark, folder)
    return comparisons.motion_matched_controls(
        decisions.analysis_scan_set(w.anat_scans, w.bold_scans), w.unlinked_scans[1])


# --------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------

def monthly_scan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Scanning throughput per study, site, modality and month."""
    w = open_workload(spark, folder)
    return reports.monthly_scan_counts(w.anat_scans, w.bold_scans)


def phantom_monthly_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly medians of travelling-phantom metrics per site."""
    return reports.phantom_monthly_medians(open_workload(spark, folder).measurements)


def participant_scan_history(spark: SparkSession, folder: str) -> DataFrame:
    """One line per participant: dates, visits and scans of each modality."""
    w = open_workload(spark, folder)
    return reports.participant_scan_history(w.anat_scans, w.bold_scans)


def visit_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Days between a participant's consecutive visits."""
    return reports.visit_intervals(open_workload(spark, folder).sessions)


def metric_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-bin histograms of every metric per study and site."""
    return reports.metric_histograms(open_workload(spark, folder).measurements)


def approx_subject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct participants per study, site and modality."""
    w = open_workload(spark, folder)
    return reports.approx_subject_counts(w.anat_scans, w.bold_scans)


def approx_metric_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of every metric per study and site."""
    return reports.approx_metric_quartiles(open_workload(spark, folder).measurements)


# --------------------------------------------------------------------------
# Loads that write tables
# --------------------------------------------------------------------------

def startup_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the five cleaned tables and report the rows written to each.

    ``loads.latest_load(spark, out_dir)`` then names a folder that every job
    takes in place of ``folder``.
    """
    out_dir = out_dir or run_folder(spark, f"tables/{loads.folder_key(folder)}")
    return loads.startup_load(spark, folder, out_dir)


def participant_removal(spark: SparkSession, folder: str, event: str = "screening_arm_3") -> DataFrame:
    """Load the tables, then take out everyone who has a registry row with ``event``."""
    out_dir = run_folder(spark, "tables-kept", stable=False)
    loads.startup_load(spark, folder, out_dir)
    listed = tables.read_registry(spark, folder).filter(F.col("redcap_event_name") == event)
    return loads.remove_participants(spark, out_dir, listed.select("record_id"))


def late_session_refresh(spark: SparkSession, folder: str, cutoff: str = "2019-01-01 00:00:00+00:00") -> DataFrame:
    """Load the tables as of ``cutoff``, bring them up to date with the later logs, and report the scans that changed."""
    out_dir = run_folder(spark, "tables-refreshed", stable=False)
    early = Workload(spark, folder)
    early.logs = early.logs.filter(F.col("inserted_at") < F.lit(cutoff).cast("timestamp"))
    loads.write_load(early, out_dir)
    return loads.refresh_sessions(Workload(spark, folder), out_dir)


def incremental_metric_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each batch of metric files into the stored long table; returns the store."""
    return loads.incremental_metric_merge(spark, folder)


def extract_csv_export(spark: SparkSession, folder: str, kind: str = "anat",
                       out_dir: str | None = None, single_file: bool = True) -> DataFrame:
    """Write an extract as CSV and return what was written, read back with its types.

    A download is one file, ``<kind>.csv``.  Without ``single_file`` it is a folder of that name, whose
    parts have a header each and are written and read in parallel.
    """
    extract = anat_extract(spark, folder) if kind == "anat" else bold_extract(spark, folder)
    out_dir = out_dir or run_folder(spark, f"exports/{loads.folder_key(folder)}", stable=False)
    write = text.write_csv if single_file else text.write_csv_parts
    return text.read_csv_like(spark, write(extract, f"{out_dir}/{kind}.csv"), extract)


def bold_csv_export(spark: SparkSession, folder: str, out_dir: str | None = None,
                    single_file: bool = True) -> DataFrame:
    """The functional extract, every motion threshold included, as :func:`extract_csv_export` writes it."""
    return extract_csv_export(spark, folder, "bold", out_dir, single_file)


# --------------------------------------------------------------------------
# Streaming loads (run to completion over the rows available now)
# --------------------------------------------------------------------------

def _stream_base(spark: SparkSession, folder: str, job: str) -> str:
    shared_dir(spark)
    return run_folder(spark, f"streams/{loads.folder_key(folder)}/{job}")


def metric_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the metric inputs into the store; returns the long table once caught up."""
    base = _stream_base(spark, folder, "metric_store")
    for query in streams.metric_ingest(
            streams.stream_table(spark, folder, tables.ANAT_METRICS),
            streams.stream_table(spark, folder, tables.BOLD_METRICS), base):
        query.awaitTermination()
    return streams.read_metric_store(spark, base, open_workload(spark, folder).sessions)


def session_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream session log rows into the session store; returns the session table once caught up."""
    base = _stream_base(spark, folder, "session_store")
    query = streams.session_upsert(
        streams.stream_table(spark, folder, tables.SESSION_LOGS), f"{base}/versions", f"{base}/checkpoint",
        open_workload(spark, folder).registry_raw)
    query.awaitTermination()
    return streams.read_session_store(spark, f"{base}/versions")


def daily_session_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running distinct-visit counts per study, site and day over the session stream."""
    base = _stream_base(spark, folder, "daily_counts")
    query = streams.daily_counts(streams.stream_table(spark, folder, tables.SESSION_LOGS),
                                 f"{base}/counts", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/counts").select(
        "study", "site", "day", F.col("visits").cast("long").alias("visits"))


# --------------------------------------------------------------------------
# Models of site effects and abnormal scans
# --------------------------------------------------------------------------

def site_predictability(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of predicting a scan's site from its quality metrics."""
    w = open_workload(spark, folder)
    return models.site_predictability(w.anat_scans, w.bold_scans)


def scan_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Mahalanobis abnormality of every scan row within its modality and scan type."""
    w = open_workload(spark, folder)
    return models.scan_anomaly_model(w.anat_scans, w.bold_scans)


def site_harmonization(spark: SparkSession, folder: str) -> DataFrame:
    """Site location and scale effects per metric, and site-adjusted measurements."""
    return models.site_harmonization(open_workload(spark, folder).measurements)
