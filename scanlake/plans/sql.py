"""SQL statements of the jobs' results, in DuckDB's dialect.

Each constant states in plain SQL what one job returns, over the four raw
inputs registered as views named ``enrolment_records``, ``session_logs``,
``anat_metrics`` and ``bold_metrics``.  The test suite runs them on DuckDB
and compares the rows with the Spark jobs, so the two sides are written
independently: the Spark code uses the DataFrame API and its own
operators, the SQL uses only standard constructs.

The shared pieces are common table expressions; a job's constant is the
``WITH`` list it needs followed by its final ``SELECT``.
"""

from __future__ import annotations

# Registry rows keyed to the first visit.
_REGISTRY = """
registry AS (
  SELECT trim(record_id) || '_01' AS new_id,
         CASE WHEN redcap_event_name = 'case_arm_2' THEN 'Case'
              WHEN redcap_event_name = 'control_arm_1' THEN 'Control' END AS diagnosis,
         mri_doa
  FROM enrolment_records
)"""

# Session ids split into parts (all rows, calibration included).
_SPLIT = """
split_ids AS (
  SELECT trim(subject_id) AS subject_id, study, date, scanner, inserted_at,
         string_split(trim(subject_id), '_') AS p
  FROM session_logs
)"""

_PREPARED = """
prepared AS (
  SELECT DISTINCT
         coalesce(p[1], 'NA') || '_' || coalesce(p[2], 'NA') || '_' || coalesce(p[3], 'NA')
           || '_' || coalesce(p[4], 'NA') AS new_id,
         study, p[2] AS site, p[3] AS participant_id, p[4] AS visit, date, scanner, inserted_at
  FROM split_ids
  WHERE subject_id IS NULL OR position('_PHA_' IN subject_id) = 0
)"""

_LATEST = """
latest AS (
  SELECT * FROM (
    SELECT *, max(date) OVER (PARTITION BY new_id) AS latest_date FROM prepared
  ) WHERE date = latest_date
)"""

_SESSIONS_DETAIL = """
sessions_detail AS (
  SELECT l.new_id, l.study, l.site, l.participant_id, l.visit,
         l.date AS logged_date,
         CASE WHEN l.date IN (DATE '1900-01-01', DATE '1990-01-01') THEN r.mri_doa ELSE l.date END AS date,
         l.scanner, l.inserted_at, r.mri_doa, r.diagnosis AS registry_diagnosis,
         CASE WHEN l.study IN ('SPASD', 'CLZ') AND contains(l.participant_id, 'P00') THEN 1
              WHEN l.study = 'SPASD' AND l.participant_id = '0007' THEN 2
              WHEN l.study = 'SPINS' AND contains(l.participant_id, 'P00') THEN 3
              WHEN l.study = 'SPINS' AND contains(l.participant_id, 'P99') THEN 4
              WHEN l.study = 'SPINS' AND l.participant_id = '0178' THEN 5
              WHEN l.study = 'OPT' AND contains(l.participant_id, 'UT9999') THEN 6
              WHEN l.study = 'CLZ' AND starts_with(l.participant_id, '6') THEN 7
         END AS rule
  FROM latest l LEFT JOIN registry r ON l.new_id = r.new_id
)"""

_SESSIONS = """
sessions AS (
  SELECT new_id, study, site, participant_id, visit, date, scanner, inserted_at,
         coalesce(CASE rule WHEN 1 THEN 'Pilot' WHEN 2 THEN 'Control'
                            WHEN 3 THEN 'Travelling Phantom' WHEN 4 THEN 'Pilot'
                            WHEN 5 THEN 'Control' WHEN 6 THEN 'Pilot' WHEN 7 THEN 'Control'
                            ELSE registry_diagnosis END, 'Case') AS diagnosis
  FROM sessions_detail
)"""


def _entity(tag: str) -> str:
    return f"nullif(regexp_extract(bids_name, '{tag}-([\\p{{L}}\\p{{Nd}}]+)_', 1), '')"


_ANAT_PARSED = f"""
anat_parsed AS (
  SELECT bids_name, cjv, cnr, efc, fber, fwhm_avg, inu_med, qi_1, qi_2, snr_total, snrd_total,
         tpm_overlap_gm, wm2max, tool_version, file_name, line_no,
         upper(string_split(regexp_replace(string_split(file_name, '/')[-1], '\\.tsv$', ''), '_')[1]) AS study,
         string_split(regexp_replace(string_split(file_name, '/')[-1], '\\.tsv$', ''), '_')[2] AS scan_type,
         'anat' AS modality,
         {_entity('sub')} AS full_subject_id,
         {_entity('ses')} AS session_id,
         {_entity('acq')} AS acquisition,
         {_entity('run')} AS run_num
  FROM anat_metrics
  WHERE regexp_matches(string_split(file_name, '/')[-1], '_T.w\\.tsv$')
)"""

_BOLD_PARSED = f"""
bold_parsed AS (
  SELECT bids_name, aor, aqi, dummy_trs, dvars_nstd, dvars_std, efc, fber, fd_mean, fd_num,
         fd_perc, fwhm_avg, gcor, gsr_x, gsr_y, snr, tsnr, tool_version, file_name, line_no,
         upper(string_split(regexp_replace(string_split(file_name, '/')[-1], '\\.tsv$', ''), '_')[1]) AS study,
         CASE string_split(regexp_replace(string_split(file_name, '/')[-1], '\\.tsv$', ''), '_')[2]
              WHEN '02mm' THEN '0.2 mm' WHEN '05mm' THEN '0.5 mm' END AS fd_threshold,
         string_split(regexp_replace(string_split(file_name, '/')[-1], '\\.tsv$', ''), '_')[3] AS modality,
         {_entity('task')} AS scan_type,
         {_entity('sub')} AS full_subject_id,
         {_entity('ses')} AS session_id,
         {_entity('acq')} AS acquisition,
         {_entity('run')} AS run_num
  FROM bold_metrics
  WHERE regexp_matches(string_split(file_name, '/')[-1], '_bold\\.tsv$')
)"""

_SITE = """CASE WHEN x.study = 'OPT' AND x.site = 'UT2' THEN 'CMP'
              WHEN x.study = 'OPT' AND x.site = 'UT1' THEN 'CMH'
              WHEN x.study = 'CLZ' AND x.site = 'ZHH' THEN 'ZHP' ELSE x.site END"""

_JOIN = """LEFT JOIN sessions s
    ON x.subject_id IS NOT DISTINCT FROM s.participant_id
   AND x.session_id IS NOT DISTINCT FROM s.visit
   AND x.study IS NOT DISTINCT FROM s.study
   AND x.site IS NOT DISTINCT FROM s.site"""

_ANAT_SCANS = f"""
anat_scans AS (
  SELECT x.bids_name, x.cjv, x.cnr, x.efc, x.fber, x.fwhm_avg, x.inu_med, x.qi_1, x.qi_2,
         x.snr_total, x.snrd_total, x.tpm_overlap_gm, x.wm2max, x.tool_version, x.file_name,
         x.line_no, x.study, x.scan_type, x.modality, x.full_subject_id, x.session_id,
         x.acquisition, x.run_num, x.run_num AS run_id, {_SITE} AS site, x.subject_id,
         s.date, s.scanner, s.inserted_at, s.new_id, s.diagnosis
  FROM (SELECT *, substring(full_subject_id, 1, 3) AS site,
               substring(full_subject_id, 4, 7) AS subject_id FROM anat_parsed) x
  {_JOIN}
)"""

_BOLD_SCANS = f"""
bold_scans AS (
  SELECT x.bids_name, x.aor, x.aqi, x.dummy_trs, x.dvars_nstd, x.dvars_std, x.efc, x.fber,
         x.fd_mean, x.fd_num, x.fd_perc, x.fwhm_avg, x.gcor, x.gsr_x, x.gsr_y, x.snr, x.tsnr,
         x.tool_version, x.file_name, x.line_no, x.study, x.fd_threshold, x.modality,
         x.scan_type, x.full_subject_id, x.session_id, x.acquisition, x.run_num,
         x.run_num AS run_id, {_SITE} AS site, x.subject_id,
         s.date, s.scanner, s.inserted_at, s.new_id, s.diagnosis
  FROM (SELECT *, substring(full_subject_id, 1, 3) AS site,
               substring(full_subject_id, 4, 7) AS subject_id FROM bold_parsed) x
  {_JOIN}
)"""

_LONG_IDS = """bids_name, tool_version, file_name, line_no, study, scan_type, modality, {thr}
         full_subject_id, session_id, acquisition, run_num, run_id, site, subject_id, date,
         scanner, inserted_at, new_id, diagnosis"""

_ANAT_METRICS = ("cjv", "cnr", "efc", "fber", "fwhm_avg", "inu_med", "qi_1", "qi_2",
                 "snr_total", "snrd_total", "tpm_overlap_gm", "wm2max")
_BOLD_METRICS = ("aor", "aqi", "dummy_trs", "dvars_nstd", "dvars_std", "efc", "fber", "fd_mean",
                 "fd_num", "fd_perc", "fwhm_avg", "gcor", "gsr_x", "gsr_y", "snr", "tsnr")


def _long_part(table: str, metrics, thr: str) -> str:
    arms = "\n  UNION ALL\n  ".join(
        f"SELECT {_LONG_IDS.format(thr=thr)}, '{m}' AS metric, CAST({m} AS DOUBLE) AS measurement FROM {table}"
        for m in metrics)
    return arms


_LONG = f"""
measurements AS (
  {_long_part('anat_scans', _ANAT_METRICS, 'CAST(NULL AS VARCHAR) AS fd_threshold,')}
  UNION ALL
  {_long_part('bold_scans', _BOLD_METRICS, 'fd_threshold,')}
)"""

SESSION_CTES = ",".join([_REGISTRY, _SPLIT, _PREPARED, _LATEST, _SESSIONS_DETAIL, _SESSIONS])
SCAN_CTES = ",".join([SESSION_CTES, _ANAT_PARSED, _BOLD_PARSED, _ANAT_SCANS, _BOLD_SCANS])
LONG_CTES = ",".join([SCAN_CTES, _LONG])


def with_sessions(select: str) -> str:
    return f"WITH {SESSION_CTES}\n{select}"


def with_scans(select: str) -> str:
    return f"WITH {SCAN_CTES}\n{select}"


def with_long(select: str) -> str:
    return f"WITH {LONG_CTES}\n{select}"


REGISTRY_TABLE_SQL = f"WITH {_REGISTRY}\nSELECT new_id, diagnosis, mri_doa FROM registry"

SESSION_ID_PARSE_SQL = f"""WITH {_SPLIT}
SELECT DISTINCT subject_id, p[1] AS study_raw, p[2] AS site, p[3] AS participant_id,
       p[4] AS visit, p[5] AS session,
       coalesce(p[1], 'NA') || '_' || coalesce(p[2], 'NA') || '_' || coalesce(p[3], 'NA')
         || '_' || coalesce(p[4], 'NA') AS new_id
FROM split_ids"""

LATEST_SESSION_PER_VISIT_SQL = f"""WITH {_SPLIT}, {_PREPARED}, {_LATEST}
SELECT new_id, study, site, participant_id, visit, date, scanner, inserted_at FROM latest"""

SESSION_TABLE_SQL = with_sessions(
    "SELECT new_id, study, site, participant_id, visit, date, scanner, inserted_at, diagnosis "
    "FROM sessions")

BIDS_NAME_PARSE_SQL = f"""
SELECT bids_name, full_subject_id, session_id, acquisition, run_num, task,
       substring(full_subject_id, 1, 3) AS site, substring(full_subject_id, 4, 7) AS subject_id
FROM (
  SELECT bids_name, {_entity('sub')} AS full_subject_id, {_entity('ses')} AS session_id,
         {_entity('acq')} AS acquisition, {_entity('run')} AS run_num, {_entity('task')} AS task
  FROM (SELECT bids_name FROM anat_metrics UNION SELECT bids_name FROM bold_metrics)
)"""

ANAT_SCAN_TABLE_SQL = with_scans("SELECT * FROM anat_scans")
BOLD_SCAN_TABLE_SQL = with_scans("SELECT * FROM bold_scans")
LONG_METRIC_TABLE_SQL = with_long("SELECT * FROM measurements")


# --------------------------------------------------------------------------
# Box statistics: quartiles at position n*p + 0.5 (clamped), linear
# interpolation, whiskers within 1.5 interquartile ranges.
# --------------------------------------------------------------------------

def _box(source: str, keys: tuple[str, ...], value: str) -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"v.{c} IS NOT DISTINCT FROM q.{c}" for c in keys)
    qs = []
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        h = f"least(greatest(n * {p} + 0.5, 1.0), n * 1.0)"
        qs.append(
            f"max(CASE WHEN rk = floor({h}) THEN x END) + ({h} - floor({h})) * "
            f"(max(CASE WHEN rk = ceil({h}) THEN x END) - max(CASE WHEN rk = floor({h}) THEN x END)) AS {name}")
    qsel = ",\n           ".join(qs)
    return f"""
box_values AS (
  SELECT {k}, CAST({value} AS DOUBLE) AS x FROM {source}
  WHERE {value} IS NOT NULL AND NOT isnan({value})
),
box_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY x) AS rk,
         count(*) OVER (PARTITION BY {k}) AS n
  FROM box_values
),
box_q AS (
  SELECT {k}, n,
           {qsel}
  FROM box_ranked GROUP BY {k}, n
),
box_stats AS (
  SELECT {", ".join("q." + c for c in keys)}, CAST(q.n AS BIGINT) AS n, min(v.x) AS min, q.q1, q.median, q.q3,
         max(v.x) AS max,
         least(q.q1, min(CASE WHEN v.x >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.x END)) AS lower_whisker,
         greatest(q.q3, max(CASE WHEN v.x <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.x END)) AS upper_whisker,
         CAST(sum(CASE WHEN v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)
                       THEN 1 ELSE 0 END) AS BIGINT) AS outliers
  FROM box_values v JOIN box_q q ON {on}
  GROUP BY {", ".join("q." + c for c in keys)}, q.n, q.q1, q.median, q.q3
)"""


def _in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


_SLICE_WHERE = (f"study IN {_in(['SPINS'])} AND site IN {_in(['CMH'])} "
                f"AND diagnosis IN {_in(['Case', 'Control'])} AND modality = 'anat' "
                f"AND scan_type IN {_in(['T1w'])} AND metric = 'cjv' "
                "AND (fd_threshold IS NULL OR fd_threshold = '0.2 mm')")

_SLICE = f"""
slice AS (SELECT * FROM measurements WHERE {_SLICE_WHERE})"""

_BOLD_EXTRACT = f"""
bold_extract AS (
  SELECT * FROM bold_scans
  WHERE study IN {_in(['SPINS', 'OPT'])} AND site IN {_in(['CMH', 'ZHH', 'CMP'])}
    AND diagnosis IN {_in(['Case', 'Control', 'Pilot'])} AND scan_type IN {_in(['rest', 'nback'])}
)"""

_STD = """
std_rows AS (SELECT * FROM measurements WHERE fd_threshold IS NULL OR fd_threshold = '0.2 mm')"""

_ANAT_FRONT = "study, site, diagnosis, subject_id, session_id, date, modality, scan_type, run_id"

FACET_STUDIES_SQL = with_scans(
    "SELECT DISTINCT study FROM (SELECT study FROM anat_scans UNION ALL SELECT study FROM bold_scans)")

FACET_SITES_SQL = with_long(
    f"SELECT DISTINCT site FROM measurements WHERE study IN {_in(['SPINS', 'OPT'])}")

FACET_GROUPS_SQL = with_long(
    f"SELECT DISTINCT diagnosis FROM measurements WHERE study IN {_in(['SPINS', 'OPT', 'CLZ'])} "
    f"AND site IN {_in(['CMH', 'ZHH', 'CMP', 'ZHP'])}")

FACET_SCAN_TYPES_SQL = with_long(
    f"SELECT DISTINCT scan_type FROM measurements WHERE study IN {_in(['SPINS'])} "
    f"AND site IN {_in(['CMH', 'ZHH'])} AND diagnosis IN {_in(['Case', 'Control'])} "
    "AND modality = 'bold'")

FACET_METRICS_SQL = with_long("SELECT DISTINCT metric FROM measurements WHERE modality = 'anat'")

METRIC_SLICE_SQL = with_long(f"SELECT * FROM measurements WHERE {_SLICE_WHERE}")

ANAT_EXTRACT_SQL = with_scans(f"""
SELECT {_ANAT_FRONT}, bids_name, cjv, cnr, efc, fber, fwhm_avg, inu_med, qi_1, qi_2, snr_total,
       snrd_total, tpm_overlap_gm, wm2max, tool_version, file_name, line_no, full_subject_id,
       acquisition, run_num, scanner, inserted_at, new_id
FROM anat_scans
WHERE study IN {_in(['SPINS'])} AND site IN {_in(['CMH', 'ZHH', 'MRC'])}
  AND diagnosis IN {_in(['Case', 'Control'])} AND scan_type IN {_in(['T1w', 'T2w'])}""")

BOLD_EXTRACT_SQL = f"WITH {SCAN_CTES}, {_BOLD_EXTRACT}\n" + f"""
SELECT {_ANAT_FRONT}, fd_threshold, bids_name, aor, aqi, dummy_trs, dvars_nstd, dvars_std, efc,
       fber, fd_mean, fd_num, fd_perc, fwhm_avg, gcor, gsr_x, gsr_y, snr, tsnr, tool_version,
       file_name, line_no, full_subject_id, acquisition, run_num, scanner, inserted_at, new_id
FROM bold_extract"""

METRIC_DISTRIBUTION_SQL = f"WITH {LONG_CTES}, {_SLICE}, {_box('slice', ('study', 'site'), 'measurement')}\n" \
    "SELECT * FROM box_stats"

THRESHOLD_COMPARISON_SQL = (
    f"WITH {SCAN_CTES}, {_BOLD_EXTRACT}, {_box('bold_extract', ('fd_threshold', 'site', 'study'), 'fd_num')}\n"
    "SELECT * FROM box_stats")

BOX_STATS_BY_SCANNER_VERSION_SQL = (
    f"WITH {LONG_CTES}, {_STD}, {_box('std_rows', ('modality', 'metric', 'scanner', 'tool_version'), 'measurement')}\n"
    "SELECT * FROM box_stats")

METRIC_BOX_CUBE_SQL = (
    f"WITH {LONG_CTES}, {_STD}, "
    f"{_box('std_rows', ('modality', 'scan_type', 'metric', 'study', 'site', 'diagnosis'), 'measurement')}\n"
    "SELECT * FROM box_stats")

_OUT_KEYS = ("modality", "scan_type", "metric", "study", "site")

METRIC_OUTLIERS_SQL = (
    f"WITH {LONG_CTES}, {_STD}, {_box('std_rows', _OUT_KEYS, 'measurement')}\n"
    "SELECT r.modality, r.scan_type, r.metric, r.study, r.site, r.bids_name, r.file_name, r.line_no,\n"
    "       r.new_id, r.diagnosis, r.measurement, b.lower_whisker, b.upper_whisker\n"
    "FROM std_rows r JOIN box_stats b ON "
    + " AND ".join(f"r.{c} IS NOT DISTINCT FROM b.{c}" for c in _OUT_KEYS)
    + "\nWHERE NOT isnan(r.measurement) AND (r.measurement < b.lower_whisker OR r.measurement > b.upper_whisker)")

SCAN_METRIC_PERCENTILES_SQL = with_long(f"""
SELECT modality, scan_type, metric, study, site, bids_name, file_name, line_no, new_id, measurement,
       CASE WHEN measurement IS NULL OR isnan(measurement) THEN NULL
            WHEN n = 1 THEN 0.0
            ELSE (SELECT count(*) FROM measurements m2
                  WHERE (m2.fd_threshold IS NULL OR m2.fd_threshold = '0.2 mm')
                    AND {" AND ".join(f"m2.{c} IS NOT DISTINCT FROM r.{c}" for c in _OUT_KEYS)}
                    AND NOT isnan(m2.measurement) AND m2.measurement < r.measurement) / (n - 1.0)
       END AS pct_rank
FROM (
  SELECT *, count(CASE WHEN measurement IS NOT NULL AND NOT isnan(measurement) THEN 1 END)
              OVER (PARTITION BY {", ".join(_OUT_KEYS)}) AS n
  FROM measurements WHERE fd_threshold IS NULL OR fd_threshold = '0.2 mm'
) r""")

COHORT_SUMMARY_CUBE_SQL = with_scans("""
SELECT modality, scan_type, study, site, diagnosis, session_id, CAST(count(*) AS BIGINT) AS participants
FROM (SELECT DISTINCT modality, scan_type, study, site, subject_id, session_id, diagnosis
      FROM (SELECT modality, scan_type, study, site, subject_id, session_id, diagnosis FROM anat_scans
            UNION ALL
            SELECT modality, scan_type, study, site, subject_id, session_id, diagnosis FROM bold_scans))
GROUP BY modality, scan_type, study, site, diagnosis, session_id""")

COHORT_SUMMARY_SQL = with_scans(f"""
SELECT study AS "Study", site AS "Site", diagnosis AS "Group", session_id AS "Visit",
       CAST(count(*) AS BIGINT) AS "Total Number Scanned"
FROM (SELECT DISTINCT study, site, subject_id, session_id, diagnosis FROM anat_scans
      WHERE study IN {_in(['SPINS'])} AND site IN {_in(['CMH'])}
        AND diagnosis IN {_in(['Case', 'Control'])} AND scan_type IN {_in(['T1w'])})
GROUP BY study, site, diagnosis, session_id""")

EXTRACT_BROWSE_PAGE_SQL = with_scans(f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY bids_name ASC NULLS LAST, file_name ASC NULLS LAST,
                                 line_no ASC NULLS LAST, inserted_at ASC NULLS LAST) AS BIGINT) AS position,
         study, site, diagnosis, subject_id, session_id, date, modality, scan_type, run_id,
         bids_name, cjv, wm2max, tool_version, file_name, line_no, inserted_at, new_id
  FROM anat_scans
  WHERE study IN {_in(['SPINS'])} AND site IN {_in(['CMH', 'ZHH', 'MRC'])}
    AND diagnosis IN {_in(['Case', 'Control'])} AND scan_type IN {_in(['T1w', 'T2w'])}
    AND (contains(lower(coalesce(study, '')), 'ses-02') OR contains(lower(coalesce(site, '')), 'ses-02')
      OR contains(lower(coalesce(diagnosis, '')), 'ses-02') OR contains(lower(coalesce(subject_id, '')), 'ses-02')
      OR contains(lower(coalesce(session_id, '')), 'ses-02') OR contains(lower(coalesce(modality, '')), 'ses-02')
      OR contains(lower(coalesce(scan_type, '')), 'ses-02') OR contains(lower(coalesce(run_id, '')), 'ses-02')
      OR contains(lower(coalesce(bids_name, '')), 'ses-02') OR contains(lower(coalesce(tool_version, '')), 'ses-02')
      OR contains(lower(coalesce(file_name, '')), 'ses-02') OR contains(lower(coalesce(full_subject_id, '')), 'ses-02')
      OR contains(lower(coalesce(acquisition, '')), 'ses-02') OR contains(lower(coalesce(run_num, '')), 'ses-02')
      OR contains(lower(coalesce(scanner, '')), 'ses-02') OR contains(lower(coalesce(new_id, '')), 'ses-02'))
) WHERE position BETWEEN 11 AND 20""")

METRIC_POINTS_COUNT_SQL = f"WITH {LONG_CTES}, {_SLICE}\n" \
    "SELECT count(*) FROM slice WHERE measurement IS NOT NULL AND NOT isnan(measurement)"

CATEGORY_LEVELS_SQL = with_long(f"""
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY first_ord, value) AS BIGINT) AS level
FROM (
  SELECT u.column_name, u.value, min(r.ord) AS first_ord
  FROM (
    SELECT *, dense_rank() OVER (ORDER BY CASE WHEN modality = 'anat' THEN 0 ELSE 1 END, file_name,
                                          line_no, pos) AS ord
    FROM (SELECT *, list_position(CASE WHEN modality = 'anat' THEN {list(_ANAT_METRICS)}
                                       ELSE {list(_BOLD_METRICS)} END, metric) AS pos
          FROM measurements)
  ) r,
  LATERAL (VALUES ('study', r.study), ('scan_type', r.scan_type), ('modality', r.modality),
                  ('metric', r.metric), ('fd_threshold', r.fd_threshold), ('site', r.site),
                  ('diagnosis', r.diagnosis)) u(column_name, value)
  WHERE u.value IS NOT NULL
  GROUP BY u.column_name, u.value
)""")

_SCANS_BOTH = """
scans_both AS (
  SELECT 'anat' AS src, modality, study, site, subject_id, session_id, bids_name, file_name, line_no,
         new_id, date, scan_type, CAST(NULL AS VARCHAR) AS fd_threshold, CAST(NULL AS DOUBLE) AS fd_perc
  FROM anat_scans
  UNION ALL
  SELECT 'bold', modality, study, site, subject_id, session_id, bids_name, file_name, line_no,
         new_id, date, scan_type, fd_threshold, fd_perc
  FROM bold_scans
)"""

SCANS_WITHOUT_SESSION_SQL = f"WITH {SCAN_CTES}, {_SCANS_BOTH}\n" + """
SELECT modality, study, site, subject_id, session_id, bids_name, file_name, line_no
FROM scans_both WHERE new_id IS NULL"""

SESSIONS_WITHOUT_SCANS_SQL = f"WITH {SCAN_CTES}, {_SCANS_BOTH}\n" + """
SELECT new_id, study, site, participant_id, visit, date, scanner, inserted_at, diagnosis
FROM sessions s
WHERE NOT EXISTS (SELECT 1 FROM scans_both b WHERE b.new_id = s.new_id)"""

REGISTRY_SESSION_MISMATCH_SQL = with_sessions("""
SELECT DISTINCT new_id, 'registry_only' AS kind FROM registry r
WHERE NOT EXISTS (SELECT 1 FROM sessions s WHERE s.new_id = r.new_id)
UNION ALL
SELECT DISTINCT new_id, 'session_only' FROM sessions s
WHERE study = 'SPINS' AND visit = '01'
  AND NOT EXISTS (SELECT 1 FROM registry r WHERE r.new_id = s.new_id)""")


def _state(m: str) -> str:
    return (f"CASE WHEN {m} IS NULL THEN 'null' WHEN isnan({m}) THEN 'NaN' "
            f"ELSE CAST({m} AS VARCHAR) END")


def _repeats(table: str, metrics, pattern: str, mod: str) -> str:
    diff = " OR ".join(f"count(DISTINCT {_state(m)}) > 1" for m in metrics)
    return f"""
  SELECT '{mod}' AS modality, upper(string_split(file_name, '/')[-1]) AS file_base, bids_name,
         CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT file_name) AS BIGINT) AS files,
         ({diff}) AS differing
  FROM {table}
  WHERE regexp_matches(string_split(file_name, '/')[-1], '{pattern}')
  GROUP BY 1, 2, 3 HAVING count(*) > 1"""


REPEATED_SCAN_NAMES_SQL = (_repeats("anat_metrics", _ANAT_METRICS, "_T.w\\.tsv$", "anat")
                           + "\nUNION ALL" + _repeats("bold_metrics", _BOLD_METRICS, "_bold\\.tsv$", "bold"))

VISIT_COMPLETENESS_SQL = with_scans("""
SELECT v.new_id, v.study, v.site, v.participant_id, v.visit,
       CAST(coalesce(a.anat_scans, 0) AS BIGINT) AS anat_scans,
       CAST(coalesce(a.t1w_scans, 0) AS BIGINT) AS t1w_scans,
       CAST(coalesce(b.bold_scans, 0) AS BIGINT) AS bold_scans,
       CAST(coalesce(b.rest_scans, 0) AS BIGINT) AS rest_scans
FROM (SELECT new_id, min(study) AS study, min(site) AS site, min(participant_id) AS participant_id,
             min(visit) AS visit FROM sessions GROUP BY new_id) v
LEFT JOIN (SELECT new_id, count(DISTINCT bids_name) AS anat_scans,
                  count(DISTINCT CASE WHEN scan_type = 'T1w' THEN bids_name END) AS t1w_scans
           FROM anat_scans WHERE new_id IS NOT NULL GROUP BY new_id) a ON a.new_id = v.new_id
LEFT JOIN (SELECT new_id, count(DISTINCT bids_name) AS bold_scans,
                  count(DISTINCT CASE WHEN scan_type = 'rest' THEN bids_name END) AS rest_scans
           FROM bold_scans WHERE new_id IS NOT NULL GROUP BY new_id) b ON b.new_id = v.new_id""")

GROUP_RULE_AUDIT_SQL = with_sessions("""
SELECT DISTINCT d.new_id, d.study, d.participant_id, d.registry_diagnosis, s.diagnosis,
       CAST(d.rule AS INTEGER) AS rule,
       CASE WHEN d.rule IS NOT NULL THEN 'rule' WHEN d.registry_diagnosis IS NOT NULL THEN 'registry'
            ELSE 'default' END AS source
FROM (SELECT *, coalesce(CASE rule WHEN 1 THEN 'Pilot' WHEN 2 THEN 'Control'
                            WHEN 3 THEN 'Travelling Phantom' WHEN 4 THEN 'Pilot'
                            WHEN 5 THEN 'Control' WHEN 6 THEN 'Pilot' WHEN 7 THEN 'Control'
                            ELSE registry_diagnosis END, 'Case') AS final_group
      FROM sessions_detail) d,
     LATERAL (SELECT d.final_group AS diagnosis) s""")

DATE_REPAIR_AUDIT_SQL = with_sessions("""
SELECT new_id, logged_date, date, date IS NOT NULL AS repaired
FROM sessions_detail WHERE logged_date IN (DATE '1900-01-01', DATE '1990-01-01')""")

SESSION_FANOUT_REPORT_SQL = with_scans("""
SELECT m.new_id, CAST(m.session_rows AS BIGINT) AS session_rows,
       CAST(coalesce(r.registry_rows, 0) AS BIGINT) AS registry_rows,
       CAST(coalesce(c.scan_rows, 0) AS BIGINT) AS scan_rows,
       CAST(coalesce(c.scan_rows, 0) * (m.session_rows - 1) AS BIGINT) AS extra_rows
FROM (SELECT new_id, count(*) AS session_rows FROM sessions GROUP BY new_id HAVING count(*) > 1) m
LEFT JOIN (SELECT new_id, count(*) AS registry_rows FROM registry GROUP BY new_id) r ON r.new_id = m.new_id
LEFT JOIN (SELECT new_id, count(*) AS scan_rows FROM (
             SELECT DISTINCT new_id, file_name, line_no FROM anat_scans WHERE new_id IS NOT NULL
             UNION SELECT DISTINCT new_id, file_name, line_no FROM bold_scans WHERE new_id IS NOT NULL)
           GROUP BY new_id) c ON c.new_id = m.new_id""")

SESSION_ID_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT subject_id, study, date, scanner, inserted_at,
         CASE WHEN subject_id IS NULL THEN 'null_id'
              WHEN contains(subject_id, '_PHA_') THEN 'calibration'
              WHEN len(string_split(trim(subject_id), '_')) <> 5
                OR list_contains(string_split(trim(subject_id), '_'), '') THEN 'pieces'
              WHEN date IS NULL THEN 'no_date' END AS reason
  FROM session_logs
) WHERE reason IS NOT NULL"""

LATE_SESSION_ARRIVALS_SQL = f"WITH {_SPLIT}\n" + """
SELECT new_id, min(study) AS study, date, inserted_at, min(lag) AS lag FROM (
  SELECT coalesce(p[1], 'NA') || '_' || coalesce(p[2], 'NA') || '_' || coalesce(p[3], 'NA')
           || '_' || coalesce(p[4], 'NA') AS new_id, study, date, inserted_at,
         CAST(floor((epoch_us(inserted_at) - (date - DATE '1970-01-01') * 86400000000) / 86400000000.0) AS INTEGER) AS lag
  FROM split_ids
  WHERE (subject_id IS NULL OR NOT contains(subject_id, '_PHA_'))
    AND date IS NOT NULL AND date NOT IN (DATE '1900-01-01', DATE '1990-01-01')
) WHERE lag > 30
GROUP BY new_id, date, inserted_at"""

MOTION_THRESHOLD_PAIRS_SQL = """
SELECT folder, study, bids_name,
       max(CASE WHEN code = '02mm' AND NOT isnan(fd_num) THEN fd_num END) AS fd_num_02,
       max(CASE WHEN code = '02mm' AND NOT isnan(fd_perc) THEN fd_perc END) AS fd_perc_02,
       max(CASE WHEN code = '05mm' AND NOT isnan(fd_num) THEN fd_num END) AS fd_num_05,
       max(CASE WHEN code = '05mm' AND NOT isnan(fd_perc) THEN fd_perc END) AS fd_perc_05
FROM (
  SELECT coalesce(regexp_extract(file_name, '^(.*)/[^/]*$', 1), '') AS folder,
         upper(string_split(regexp_replace(string_split(file_name, '/')[-1], '\\.tsv$', ''), '_')[1]) AS study,
         string_split(regexp_replace(string_split(file_name, '/')[-1], '\\.tsv$', ''), '_')[2] AS code,
         bids_name, fd_num, fd_perc
  FROM bold_metrics WHERE regexp_matches(string_split(file_name, '/')[-1], '_bold\\.tsv$')
) WHERE code IN ('02mm', '05mm')
GROUP BY folder, study, bids_name"""

HIGH_MOTION_SCANS_SQL = with_scans("""
SELECT study, site, diagnosis, new_id, bids_name, scan_type, max(fd_perc) AS max_fd_perc
FROM bold_scans WHERE fd_threshold = '0.2 mm' AND fd_perc IS NOT NULL AND NOT isnan(fd_perc) AND fd_perc > 50
GROUP BY study, site, diagnosis, new_id, bids_name, scan_type""")

MONTHLY_SCAN_COUNTS_SQL = f"WITH {SCAN_CTES}, {_SCANS_BOTH}\n" + """
SELECT study, site, modality, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(count(DISTINCT bids_name) AS BIGINT) AS scans,
       CAST(count(DISTINCT subject_id) AS BIGINT) AS participants,
       CAST(count(DISTINCT new_id) AS BIGINT) AS visits
FROM scans_both WHERE date IS NOT NULL
GROUP BY study, site, modality, month"""

PARTICIPANT_SCAN_HISTORY_SQL = f"WITH {SCAN_CTES}, {_SCANS_BOTH}\n" + """
SELECT study, site, subject_id, min(date) AS first_date, max(date) AS last_date,
       CAST(count(DISTINCT session_id) AS BIGINT) AS visits,
       CAST(count(DISTINCT CASE WHEN src = 'anat' THEN bids_name END) AS BIGINT) AS anat_scans,
       CAST(count(DISTINCT CASE WHEN src = 'bold' THEN bids_name END) AS BIGINT) AS bold_scans
FROM scans_both GROUP BY study, site, subject_id"""

VISIT_INTERVALS_SQL = with_sessions("""
SELECT study, site, participant_id, visit, new_id, visit_date,
       CAST(visit_date - lag(visit_date) OVER (PARTITION BY study, site, participant_id
                                               ORDER BY visit ASC NULLS LAST, new_id) AS INTEGER)
         AS days_since_previous
FROM (SELECT new_id, min(study) AS study, min(site) AS site, min(participant_id) AS participant_id,
             min(visit) AS visit, max(date) AS visit_date
      FROM sessions GROUP BY new_id HAVING max(date) IS NOT NULL)""")

PHANTOM_MONTHLY_MEDIANS_SQL = (
    f"WITH {LONG_CTES}, {_STD},\n"
    "phantom AS (SELECT site, modality, metric, CAST(date_trunc('month', date) AS DATE) AS month, measurement\n"
    "            FROM std_rows WHERE diagnosis = 'Travelling Phantom' AND date IS NOT NULL),\n"
    + _box('phantom', ('site', 'modality', 'metric', 'month'), 'measurement')
    + "\nSELECT site, modality, metric, month, n, median FROM box_stats")

METRIC_HISTOGRAMS_SQL = (
    f"WITH {LONG_CTES}, {_STD}\n" + """
SELECT modality, metric, study, site, bin,
       lo + bin * (hi - lo) / 20.0 AS bin_low,
       CASE WHEN bin = 19 THEN hi ELSE lo + (bin + 1) * (hi - lo) / 20.0 END AS bin_high,
       CAST(count(*) AS BIGINT) AS count
FROM (
  SELECT r.modality, r.metric, r.study, r.site, g.lo, g.hi,
         CAST(CASE WHEN g.hi = g.lo THEN 0
                   ELSE least(floor(20 * (r.measurement - g.lo) / (g.hi - g.lo)), 19) END AS INTEGER) AS bin
  FROM std_rows r
  JOIN (SELECT modality, metric, min(measurement) AS lo, max(measurement) AS hi FROM std_rows
        WHERE measurement IS NOT NULL AND NOT isnan(measurement) GROUP BY modality, metric) g
    ON r.modality IS NOT DISTINCT FROM g.modality AND r.metric = g.metric
  WHERE r.measurement IS NOT NULL AND NOT isnan(r.measurement)
) GROUP BY modality, metric, study, site, bin, lo, hi""")

INCREMENTAL_METRIC_MERGE_SQL = LONG_METRIC_TABLE_SQL

EXTRACT_CSV_EXPORT_SQL = ANAT_EXTRACT_SQL

BOLD_CSV_EXPORT_SQL = BOLD_EXTRACT_SQL

STARTUP_LOAD_SQL = with_long("""
SELECT 'registry' AS "table", CAST(count(*) AS BIGINT) AS "rows" FROM registry
UNION ALL SELECT 'sessions', CAST(count(*) AS BIGINT) FROM sessions
UNION ALL SELECT 'anat_scans', CAST(count(*) AS BIGINT) FROM anat_scans
UNION ALL SELECT 'bold_scans', CAST(count(*) AS BIGINT) FROM bold_scans
UNION ALL SELECT 'measurements', CAST(count(*) AS BIGINT) FROM measurements""")

METRIC_STREAM_INGEST_SQL = LONG_METRIC_TABLE_SQL

SESSION_STREAM_UPSERT_SQL = SESSION_TABLE_SQL

DAILY_SESSION_COUNTS_STREAM_SQL = f"WITH {_SPLIT}\n" + """
SELECT study, site, day, CAST(count(*) AS BIGINT) AS visits FROM (
  SELECT DISTINCT study, p[2] AS site, date AS day,
         coalesce(p[1], 'NA') || '_' || coalesce(p[2], 'NA') || '_' || coalesce(p[3], 'NA')
           || '_' || coalesce(p[4], 'NA') AS new_id
  FROM split_ids
  WHERE (subject_id IS NULL OR NOT contains(subject_id, '_PHA_'))
    AND date IS NOT NULL AND date NOT IN (DATE '1900-01-01', DATE '1990-01-01')
) GROUP BY study, site, day"""

SCAN_FLAG_REPORT_SQL = (
    f"WITH {LONG_CTES}, {_STD}, {_box('std_rows', _OUT_KEYS, 'measurement')}, {_SCANS_BOTH},\n"
    "outlier_rows AS (\n"
    "  SELECT r.modality, r.file_name, r.line_no, count(DISTINCT r.metric) AS cnt\n"
    "  FROM std_rows r JOIN box_stats b ON "
    + " AND ".join(f"r.{c} IS NOT DISTINCT FROM b.{c}" for c in _OUT_KEYS)
    + "\n  WHERE NOT isnan(r.measurement)\n"
    "    AND (r.measurement < b.lower_whisker OR r.measurement > b.upper_whisker)\n"
    "  GROUP BY r.modality, r.file_name, r.line_no)\n"
    """SELECT s.modality, s.file_name, s.line_no, min(s.bids_name) AS bids_name, min(s.study) AS study,
       min(s.site) AS site, bool_or(s.new_id IS NULL) AS no_session,
       CAST(coalesce(max(o.cnt), 0) AS BIGINT) AS outlier_metrics,
       coalesce(bool_or(s.src = 'bold' AND s.fd_threshold = '0.2 mm' AND NOT isnan(s.fd_perc)
                        AND s.fd_perc > 50), false) AS high_motion
FROM scans_both s
LEFT JOIN outlier_rows o ON s.modality IS NOT DISTINCT FROM o.modality
                        AND s.file_name = o.file_name AND s.line_no = o.line_no
GROUP BY s.modality, s.file_name, s.line_no""")
