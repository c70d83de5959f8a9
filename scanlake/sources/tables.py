"""The four raw inputs, read with declared column types.

Inputs arrive as Parquet tables named after the input (one folder or file
per table).  Declared types are applied with a projection, so a table
whose writer chose another numeric or date representation still yields the
types the pipeline expects, and only the columns a query touches are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REGISTRY = "enrolment_records"
SESSION_LOGS = "session_logs"
ANAT_METRICS = "anat_metrics"
BOLD_METRICS = "bold_metrics"

ANAT_METRIC_COLUMNS = ("cjv", "cnr", "efc", "fber", "fwhm_avg", "inu_med", "qi_1", "qi_2",
                       "snr_total", "snrd_total", "tpm_overlap_gm", "wm2max")
BOLD_METRIC_COLUMNS = ("aor", "aqi", "dummy_trs", "dvars_nstd", "dvars_std", "efc", "fber",
                       "fd_mean", "fd_num", "fd_perc", "fwhm_avg", "gcor", "gsr_x", "gsr_y",
                       "snr", "tsnr")

DECLARED: dict[str, list[tuple[str, str]]] = {
    REGISTRY: [("record_id", "string"), ("redcap_event_name", "string"), ("mri_doa", "date"),
               ("consent_date", "date"), ("comments", "string")],
    SESSION_LOGS: [("subject_id", "string"), ("study", "string"), ("date", "date"),
                   ("scanner", "string"), ("inserted_at", "timestamp")],
    ANAT_METRICS: [("bids_name", "string")] + [(m, "double") for m in ANAT_METRIC_COLUMNS]
    + [("tool_version", "string"), ("file_name", "string"), ("line_no", "bigint")],
    BOLD_METRICS: [("bids_name", "string")] + [(m, "double") for m in BOLD_METRIC_COLUMNS]
    + [("tool_version", "string"), ("file_name", "string"), ("line_no", "bigint")],
}


def ddl(table: str) -> str:
    """The declared schema of an input as a DDL string."""
    return ", ".join(f"`{c}` {t}" for c, t in DECLARED[table])


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def with_declared_types(df: DataFrame, table: str) -> DataFrame:
    """Cast the declared columns and keep any extra columns after them."""
    declared = DECLARED[table]
    names = {c for c, _ in declared}
    cols = [F.col(f"`{c}`").cast(t).alias(c) if c in df.columns else F.lit(None).cast(t).alias(c)
            for c, t in declared]
    extra = [F.col(f"`{c}`") for c in df.columns if c not in names]
    return df.select(*cols, *extra)


#: Schemas already read from file footers, by table path.
_SCHEMAS: dict[str, StructType] = {}


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw input from ``folder`` with its declared types.

    The files are listed on every call, so files added since are read; only the
    schema found in their footers is remembered.
    """
    path = table_path(folder, table)
    if path not in _SCHEMAS:
        _SCHEMAS[path] = spark.read.parquet(path).schema
    return with_declared_types(spark.read.schema(_SCHEMAS[path]).parquet(path), table)


def read_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, REGISTRY)


def read_session_logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, SESSION_LOGS)


def read_anat_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, ANAT_METRICS)


def read_bold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, BOLD_METRICS)
