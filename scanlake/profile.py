"""Cleaning rules and query selections.

The values here are the defaults of the imaging workload the library was
built for.  They are plain data so that another study can pass its own
profile without touching the pipeline code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Group override rules, applied in this order; the first match wins.
# Each rule: (studies, test on participant_id, value, group).
# Tests: "contains" (substring), "equals" (whole id), "starts" (prefix).
GROUP_RULES: tuple[tuple[tuple[str, ...], str, str, str], ...] = (
    (("SPASD", "CLZ"), "contains", "P00", "Pilot"),
    (("SPASD",), "equals", "0007", "Control"),
    (("SPINS",), "contains", "P00", "Travelling Phantom"),
    (("SPINS",), "contains", "P99", "Pilot"),
    (("SPINS",), "equals", "0178", "Control"),
    (("OPT",), "contains", "UT9999", "Pilot"),
    (("CLZ",), "starts", "6", "Control"),
)

# Group given to a visit that no rule and no registry label decides.
DEFAULT_GROUP = "Case"

# The registry describes this visit of each participant.
REGISTRY_VISIT = "01"

# Registry event names and the group they stand for.
ARM_LABELS: tuple[tuple[str, str], ...] = (
    ("case_arm_2", "Case"),
    ("control_arm_1", "Control"),
)

# Session ids holding this marker are scanner calibration sessions.
CALIBRATION_MARKER = "_PHA_"

# Dates the archive writes when the real scan date was not entered.
PLACEHOLDER_DATES: tuple[dt.date, ...] = (dt.date(1900, 1, 1), dt.date(1990, 1, 1))

# Site codes renamed after the session join: (study, site) -> site.
SITE_ALIASES: tuple[tuple[str, str, str], ...] = (
    ("OPT", "UT2", "CMP"),
    ("OPT", "UT1", "CMH"),
    ("CLZ", "ZHH", "ZHP"),
)

# Head-motion threshold codes in functional file names and their labels.
THRESHOLD_LABELS: tuple[tuple[str, str], ...] = (
    ("02mm", "0.2 mm"),
    ("05mm", "0.5 mm"),
)

# Threshold shown by the interactive views next to anatomical rows.
DEFAULT_THRESHOLD = "0.2 mm"

# Parts of a logged session id, split at "_".
SESSION_ID_PARTS = ("study_raw", "site", "participant_id", "visit", "session")

# Tags of a scan name whose values are parsed, and the column each fills.
SCAN_NAME_TAGS: tuple[tuple[str, str], ...] = (
    ("sub", "full_subject_id"),
    ("ses", "session_id"),
    ("acq", "acquisition"),
    ("run", "run_num"),
    ("task", "task"),
)

# Metric column ranges of the two metric tables, by position.
ANAT_METRIC_RANGE = ("cjv", "wm2max")
BOLD_METRIC_RANGE = ("aor", "tsnr")

# Category columns of the long table, numbered by first appearance.
CATEGORY_COLUMNS = ("study", "scan_type", "modality", "metric", "fd_threshold", "site", "diagnosis")

# Leading columns of the two extracts.
ANAT_EXTRACT_FRONT = ("study", "site", "diagnosis", "subject_id", "session_id", "date",
                      "modality", "scan_type", "run_id")
BOLD_EXTRACT_FRONT = ANAT_EXTRACT_FRONT + ("fd_threshold",)


@dataclass(frozen=True)
class Selection:
    """The cohort a user picks: lists match exactly, ``None`` in a list matches null."""

    studies: tuple = ("SPINS",)
    sites: tuple = ("CMH",)
    groups: tuple = ("Case", "Control")
    modality: str = "anat"
    scan_types: tuple = ("T1w",)
    metric: str = "cjv"
    thresholds: tuple = (None, DEFAULT_THRESHOLD)


@dataclass(frozen=True)
class CleaningProfile:
    """All constants the cleaning pipeline applies, as one value."""

    group_rules: tuple = GROUP_RULES
    default_group: str = DEFAULT_GROUP
    registry_visit: str = REGISTRY_VISIT
    registry_study: str = "SPINS"
    arm_labels: tuple = ARM_LABELS
    calibration_marker: str = CALIBRATION_MARKER
    placeholder_dates: tuple = PLACEHOLDER_DATES
    site_aliases: tuple = SITE_ALIASES
    threshold_labels: tuple = THRESHOLD_LABELS
    anat_file_pattern: str = r"_T.w\.tsv$"
    bold_file_pattern: str = r"_bold\.tsv$"
    extra: dict = field(default_factory=dict)


DEFAULT_PROFILE = CleaningProfile()
