"""The cleaning pipeline: raw inputs to the registry, session, scan and long tables.

registry_table
    One keyed, labelled row per registry record.
session_table
    The latest logged session of each participant visit, with repaired
    dates and a participant group from the registry and override rules.
anat_scan_table / bold_scan_table
    Metric rows with file-name and scan-name parts, joined to their
    session, with harmonised site codes.
long_metric_table
    One row per scan row and metric: the table the interactive queries
    read.

All steps take and return DataFrames, so files, tables and streams go
through the same code.  The plan shuffles only where the semantics need it:
removing repeated session rows, picking each visit's latest date (a partial
aggregate joined back) and the two joins, which adaptive execution turns
into broadcasts when the session side is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.expressions import (
    apply_rules,
    compose_key,
    extract_entity,
    file_base,
    file_stem,
    recode_values,
    remap_by_keys,
    repair_dates,
    slice_fixed_width,
    split_columns,
)
from scanlake.functions.predicates import exclude_pattern
from scanlake.operators.relational import (
    column_range,
    join_null_safe,
    latest_per_key,
    unpivot_columns,
)
from scanlake.profile import DEFAULT_PROFILE, SESSION_ID_PARTS, CleaningProfile

REGISTRY_COLUMNS = ("new_id", "diagnosis", "mri_doa")
PREPARED_SESSION_COLUMNS = ("new_id", "study", "site", "participant_id", "visit", "date",
                            "scanner", "inserted_at")
SESSION_COLUMNS = PREPARED_SESSION_COLUMNS + ("diagnosis",)
SESSION_JOIN_COLUMNS = ("date", "scanner", "inserted_at", "new_id", "diagnosis")
SCAN_ID_COLUMNS = ("full_subject_id", "session_id", "acquisition", "run_num", "run_id",
                   "site", "subject_id")
LONG_COLUMNS = ("bids_name", "tool_version", "file_name", "line_no", "study", "scan_type",
                "modality", "fd_threshold", "full_subject_id", "session_id", "acquisition",
                "run_num", "run_id", "site", "subject_id", "date", "scanner", "inserted_at",
                "new_id", "diagnosis", "metric", "measurement")
LOG_COLUMNS = ("subject_id", "study", "date", "scanner", "inserted_at")
TRAILING_WIDE_COLUMNS = ("tool_version", "file_name", "line_no")


def others(df: DataFrame, known: Sequence[str]) -> list[str]:
    """Columns of ``df`` besides the known ones: notes that travel with their rows."""
    return [c for c in df.columns if c not in known]


# --------------------------------------------------------------------------
# Registry
# --------------------------------------------------------------------------

def registry_table(registry: DataFrame, profile: CleaningProfile = DEFAULT_PROFILE) -> DataFrame:
    """Key each registry record to its participant's first visit and label its arm.

    One row per input row (repeats stay).  ``new_id`` is the trimmed record
    id plus ``_<registry visit>``; ``diagnosis`` maps the arm names
    exactly and is null for any other or missing event.
    """
    return registry.select(
        F.concat(F.trim(F.col("record_id")), F.lit("_" + profile.registry_visit)).alias("new_id"),
        recode_values("redcap_event_name", profile.arm_labels).alias("diagnosis"),
        F.col("mri_doa").cast("date").alias("mri_doa"),
    )


# --------------------------------------------------------------------------
# Sessions
# --------------------------------------------------------------------------

def split_session_ids(logs: DataFrame) -> DataFrame:
    """Trim ``subject_id`` and split it into its five parts plus the visit key.

    Missing parts are null, parts after the fifth are dropped; ``new_id``
    joins study code, site, participant and visit, printing null as ``NA``.
    """
    trimmed = logs.withColumn("subject_id", F.trim(F.col("subject_id")))
    parts = trimmed.withColumns(split_columns("subject_id", SESSION_ID_PARTS, "_"))
    return parts.withColumn("new_id", compose_key(["study_raw", "site", "participant_id", "visit"]))


def prepare_session_rows(logs: DataFrame, profile: CleaningProfile = DEFAULT_PROFILE) -> DataFrame:
    """Session log rows ready for the latest-session choice.

    Calibration sessions are dropped (a null id stays), ids are split, the
    study code and session number are dropped and repeated rows removed:
    two exports of the same visit on the same day collapse into one row.
    """
    kept = exclude_pattern(logs.withColumn("subject_id", F.trim(F.col("subject_id"))),
                           "subject_id", _literal_regex(profile.calibration_marker))
    split = split_session_ids(kept)
    return split.select(*PREPARED_SESSION_COLUMNS, *others(logs, LOG_COLUMNS)).distinct()


def latest_sessions(logs: DataFrame, profile: CleaningProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per visit key, every prepared row dated on the visit's latest non-null date."""
    return latest_per_key(prepare_session_rows(logs, profile), "new_id", "date")


def _participant_test(kind: str, value: str) -> Column:
    pid = F.col("participant_id")
    if kind == "contains":
        return pid.contains(value)
    if kind == "equals":
        return pid == value
    if kind == "starts":
        return pid.startswith(value)
    raise ValueError(f"unknown participant test {kind!r}")


def group_rule_conditions(profile: CleaningProfile = DEFAULT_PROFILE) -> list[tuple[Column, str]]:
    """The override rules as (condition, group), in order."""
    out = []
    for studies, kind, value, group in profile.group_rules:
        cond = F.col("study").isin(list(studies)) & _participant_test(kind, value)
        out.append((F.coalesce(cond, F.lit(False)), group))
    return out


def sessions_detailed(logs: DataFrame, registry: DataFrame,
                      profile: CleaningProfile = DEFAULT_PROFILE) -> DataFrame:
    """The session table plus the columns the audits need.

    Extra columns: ``logged_date`` (the latest date before repair),
    ``mri_doa``, ``registry_diagnosis`` and ``rule`` (the number of the
    override rule that decided the group, or null).
    """
    return sessions_detailed_from_prepared(prepare_session_rows(logs, profile), registry, profile)


def sessions_detailed_from_prepared(prepared: DataFrame, registry: DataFrame,
                                    profile: CleaningProfile = DEFAULT_PROFILE) -> DataFrame:
    """:func:`sessions_detailed` from rows already prepared and de-duplicated."""
    latest = latest_per_key(prepared, "new_id", "date")
    reg = registry_table(registry, profile).withColumnRenamed("diagnosis", "registry_diagnosis")
    joined = latest.join(reg, "new_id", "left")
    rules = group_rule_conditions(profile)
    rule_no = apply_rules([(c, i + 1) for i, (c, _) in enumerate(rules)], F.lit(None).cast("int"))
    group = apply_rules(rules, F.col("registry_diagnosis"))
    return joined.select(
        *[c for c in prepared.columns if c != "date"],
        F.col("date").alias("logged_date"),
        repair_dates("date", profile.placeholder_dates, "mri_doa").alias("date"),
        "mri_doa",
        "registry_diagnosis",
        rule_no.cast("int").alias("rule"),
        F.coalesce(group, F.lit(profile.default_group)).alias("diagnosis"),
    )


def session_table(logs: DataFrame, registry: DataFrame,
                  profile: CleaningProfile = DEFAULT_PROFILE) -> DataFrame:
    """The cleaned session table: one row per latest session of a visit and registry match."""
    return sessions_detailed(logs, registry, profile).select(*SESSION_COLUMNS, *others(logs, LOG_COLUMNS))


def _literal_regex(text: str) -> str:
    import re
    return re.escape(text)


# --------------------------------------------------------------------------
# Scans
# --------------------------------------------------------------------------

def scan_name_parts(name: str | Column = "bids_name", with_task: bool = False) -> dict[str, Column]:
    """Entities of a scan name and the site and participant cut from the subject."""
    parts = {
        "full_subject_id": extract_entity(name, "sub"),
        "session_id": extract_entity(name, "ses"),
        "acquisition": extract_entity(name, "acq"),
        "run_num": extract_entity(name, "run"),
    }
    if with_task:
        parts["task"] = extract_entity(name, "task")
    return parts


def named_site() -> Column:
    """The site as scan names and sessions have it, before codes are harmonised."""
    return slice_fixed_width("full_subject_id", 1, 3)


def _site_and_subject() -> dict[str, Column]:
    return {
        "site": named_site(),
        "subject_id": slice_fixed_width("full_subject_id", 4, 10),
    }


def keep_files(df: DataFrame, pattern: str) -> DataFrame:
    """Rows whose file's base name matches ``pattern`` (a regex)."""
    return df.filter(file_base("file_name").rlike(pattern))


def _attach_sessions(scans: DataFrame, sessions: DataFrame,
                     profile: CleaningProfile) -> DataFrame:
    """Left-join sessions on participant, visit, study and site; nulls match nulls.

    Every matching session row yields a row; unmatched scans keep null
    session columns.  Site codes are harmonised after the join, as the join
    uses the codes of the scan names.
    """
    right = sessions.select("participant_id", "visit", "study", "site", *SESSION_JOIN_COLUMNS,
                            *_notes(sessions, scans))
    joined = join_null_safe(scans, right, ["subject_id", "session_id", "study", "site"],
                            ["participant_id", "visit", "study", "site"], how="left")
    return joined.withColumn("site", remap_by_keys("site", "study", profile.site_aliases))


def link_sessions(long: DataFrame, sessions: DataFrame, profile: CleaningProfile = DEFAULT_PROFILE) -> DataFrame:
    """Long rows that were stored without sessions, joined to those known now."""
    # The join needs the site as scan names have it, before codes are harmonised.
    scans = long.drop(*SESSION_JOIN_COLUMNS).withColumns(_site_and_subject())
    return _attach_sessions(scans, sessions, profile).select(*LONG_COLUMNS)


def _notes(sessions: DataFrame, scans: DataFrame) -> list[str]:
    """Extra session columns whose names the scans do not use."""
    return others(sessions, [*SESSION_COLUMNS, *scans.columns])


def anat_scan_table(anat: DataFrame, sessions: DataFrame,
                    profile: CleaningProfile = DEFAULT_PROFILE) -> DataFrame:
    """Anatomical metric rows with their scan parts, session, group and date."""
    metrics = column_range(anat, "cjv", "wm2max")
    rows = keep_files(anat, profile.anat_file_pattern)
    stem = split_columns(file_stem("file_name"), ["_study", "_scan_type"], "_")
    parsed = (rows.withColumns(stem)
              .withColumns({"study": F.upper(F.col("_study")), "scan_type": F.col("_scan_type"),
                            "modality": F.lit("anat")})
              .withColumns(scan_name_parts())
              .withColumns(_site_and_subject()))
    joined = _attach_sessions(parsed, sessions, profile)
    wide = _wide_leading(anat, metrics)
    return joined.select(
        *wide, "study", "scan_type", "modality", "full_subject_id", "session_id", "acquisition",
        "run_num", F.col("run_num").alias("run_id"), "site", "subject_id", *SESSION_JOIN_COLUMNS,
        *_notes(sessions, parsed))


def bold_scan_table(bold: DataFrame, sessions: DataFrame,
                    profile: CleaningProfile = DEFAULT_PROFILE) -> DataFrame:
    """Functional metric rows, one per scan and motion-threshold file."""
    metrics = column_range(bold, "aor", "tsnr")
    rows = keep_files(bold, profile.bold_file_pattern)
    stem = split_columns(file_stem("file_name"), ["_study", "_threshold", "_modality"], "_")
    parsed = (rows.withColumns(stem)
              .withColumns({"study": F.upper(F.col("_study")),
                            "fd_threshold": recode_values("_threshold", profile.threshold_labels),
                            "modality": F.col("_modality"),
                            "scan_type": extract_entity("bids_name", "task")})
              .withColumns(scan_name_parts())
              .withColumns(_site_and_subject()))
    joined = _attach_sessions(parsed, sessions, profile)
    wide = _wide_leading(bold, metrics)
    return joined.select(
        *wide, "study", "fd_threshold", "modality", "scan_type", "full_subject_id", "session_id",
        "acquisition", "run_num", F.col("run_num").alias("run_id"), "site", "subject_id",
        *SESSION_JOIN_COLUMNS, *_notes(sessions, parsed))


def scans_unlinked(raw: DataFrame, modality: str, profile: CleaningProfile = DEFAULT_PROFILE) -> DataFrame:
    """A modality's scan table with null session columns, for queries that use none of them."""
    none = raw.sparkSession.createDataFrame([], "participant_id string, visit string, study string, "
                                                "site string, date date, scanner string, "
                                                "inserted_at timestamp, new_id string, diagnosis string")
    build = anat_scan_table if modality == "anat" else bold_scan_table
    return build(raw, none, profile)


def _wide_leading(raw: DataFrame, metrics: Sequence[str]) -> list[str]:
    """bids_name, the metric range, then the other raw columns in their order."""
    rest = [c for c in raw.columns if c != "bids_name" and c not in metrics]
    return ["bids_name", *metrics, *rest]


# --------------------------------------------------------------------------
# Long table
# --------------------------------------------------------------------------

ANAT_RANGE = ("cjv", "wm2max")
BOLD_RANGE = ("aor", "tsnr")


def metric_columns(scans: DataFrame, modality: str) -> list[str]:
    first, last = ANAT_RANGE if modality == "anat" else BOLD_RANGE
    return column_range(scans, first, last)


def long_metric_table(anat_scans: DataFrame | None, bold_scans: DataFrame | None,
                      metrics: Sequence[str] | None = None, notes: Sequence[str] = ()) -> DataFrame:
    """One row per scan row and metric, metrics taken from each table's range.

    ``notes`` are further columns of the scan tables to keep.

    With ``metrics`` given, only those columns are unpivoted: Catalyst does
    not prune unpivoted columns through a later filter on the metric name,
    so asking for one metric here reads one metric column instead of all.
    """
    parts = []
    for scans, modality in ((anat_scans, "anat"), (bold_scans, "bold")):
        if scans is None:
            continue
        cols = metric_columns(scans, modality)
        if metrics is not None:
            cols = [c for c in cols if c in set(metrics)]
        if not cols:
            continue
        ids = [c for c in (*LONG_COLUMNS[:-2], *notes) if c in scans.columns]
        long = unpivot_columns(scans, ids, cols, "metric", "measurement")
        if "fd_threshold" not in ids:
            long = long.withColumn("fd_threshold", F.lit(None).cast("string"))
        parts.append(long.select(*LONG_COLUMNS, *notes))
    if not parts:
        ref = anat_scans if anat_scans is not None else bold_scans
        return unpivot_columns(ref, [c for c in LONG_COLUMNS[:-2] if c in ref.columns],
                               metric_columns(ref, "anat" if ref is anat_scans else "bold"),
                               "metric", "measurement") \
            .withColumn("fd_threshold", F.lit(None).cast("string")).select(*LONG_COLUMNS).limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
