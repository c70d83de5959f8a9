"""Lazy access to the raw inputs and cleaned tables of one data folder.

A folder holds either the four raw inputs or, if its name starts with
``load-``, the cleaned tables that a load has written.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.plans import etl
from scanlake.profile import DEFAULT_PROFILE, CleaningProfile
from scanlake.sources import tables


class Workload:
    """The four inputs in ``folder`` and the tables the pipeline derives from them.

    Every property is a lazy DataFrame; nothing is computed until a query
    runs an action, so a query reads only the inputs and columns it needs.
    """

    def __init__(self, spark: SparkSession, folder: str,
                 profile: CleaningProfile = DEFAULT_PROFILE):
        self.spark = spark
        self.folder = folder
        self.profile = profile

    # Raw inputs -----------------------------------------------------------
    @cached_property
    def registry_raw(self) -> DataFrame:
        return tables.read_registry(self.spark, self.folder)

    @cached_property
    def logs(self) -> DataFrame:
        return tables.read_session_logs(self.spark, self.folder)

    @cached_property
    def anat_raw(self) -> DataFrame:
        return tables.read_anat_metrics(self.spark, self.folder)

    @cached_property
    def bold_raw(self) -> DataFrame:
        return tables.read_bold_metrics(self.spark, self.folder)

    # Cleaned tables -------------------------------------------------------
    @cached_property
    def registry(self) -> DataFrame:
        return etl.registry_table(self.registry_raw, self.profile)

    @cached_property
    def sessions(self) -> DataFrame:
        return etl.session_table(self.logs, self.registry_raw, self.profile)

    @cached_property
    def anat_scans(self) -> DataFrame:
        return etl.anat_scan_table(self.anat_raw, self.sessions, self.profile)

    @cached_property
    def bold_scans(self) -> DataFrame:
        return etl.bold_scan_table(self.bold_raw, self.sessions, self.profile)

    @cached_property
    def unlinked_scans(self) -> tuple[DataFrame, DataFrame]:
        """Both scan tables without their sessions, which costs no join."""
        return (etl.scans_unlinked(self.anat_raw, "anat", self.profile),
                etl.scans_unlinked(self.bold_raw, "bold", self.profile))

    def long(self, metrics=None, modality: str | None = None) -> DataFrame:
        """The long metric table, optionally only some metrics or one modality."""
        anat = self.anat_scans if modality in (None, "anat") else None
        bold = self.bold_scans if modality in (None, "bold") else None
        return etl.long_metric_table(anat, bold, metrics, etl.others(self.sessions, etl.SESSION_COLUMNS))

    @cached_property
    def measurements(self) -> DataFrame:
        return self.long()


LOAD_PREFIX = "load-"
TABLE_NAMES = ("registry", "sessions", "anat_scans", "bold_scans", "measurements")


def read_loaded(spark: SparkSession, load: str, name: str) -> DataFrame:
    """A table of a finished load, with its columns in table order.

    Scan tables take ``study`` from the folder names, so a filter on it
    skips the folders of other studies.
    """
    load = load.rstrip("/")
    df = spark.read.schema(spark.read.parquet(f"{load}/schemas/{name}").schema).parquet(f"{load}/{name}")
    if name == "measurements":
        return df.select(*etl.LONG_COLUMNS, *etl.others(df, etl.LONG_COLUMNS))
    if "study_folder" in df.columns:
        return df.withColumn("study", F.expr("substring(study_folder, 3)")).drop("study_folder")
    return df


class LoadedWorkload(Workload):
    """The cleaned tables of a finished load; it has no raw inputs."""

    @cached_property
    def registry(self) -> DataFrame:
        return read_loaded(self.spark, self.folder, "registry")

    @cached_property
    def sessions(self) -> DataFrame:
        return read_loaded(self.spark, self.folder, "sessions")

    @cached_property
    def anat_scans(self) -> DataFrame:
        return read_loaded(self.spark, self.folder, "anat_scans")

    @cached_property
    def bold_scans(self) -> DataFrame:
        return read_loaded(self.spark, self.folder, "bold_scans")

    @cached_property
    def unlinked_scans(self) -> tuple[DataFrame, DataFrame]:
        return self.anat_scans, self.bold_scans

    @cached_property
    def measurements(self) -> DataFrame:
        return read_loaded(self.spark, self.folder, "measurements")


def open_workload(spark: SparkSession, folder: str) -> Workload:
    """The tables in ``folder``, raw or loaded."""
    loaded = folder.rstrip("/").rsplit("/", 1)[-1].startswith(LOAD_PREFIX)
    return (LoadedWorkload if loaded else Workload)(spark, folder)
