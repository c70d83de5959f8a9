"""Session helpers: a local session for development and the shared work folder.

Jobs that write tables or keep streaming state need a folder that every
executor and the Spark driver can reach.  On a cluster that is the folder
named by ``spark.checkpoint.dir``; the helpers here read it from the running
session and only invent a local one when Spark itself runs locally and the
setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "scanlake", cores: str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins at runtime (broadcasting a side only
    when its measured size is under the threshold), coalesces small shuffle
    partitions and splits skewed ones.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    try:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        conf_dir = None
    if conf_dir:
        return conf_dir
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir appends a per-application folder; use its parent.
        return current.rsplit("/", 1)[0]
    return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and stream state.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and
    Spark runs in local mode, a fresh temporary folder is created and set as
    the checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder would not be visible to other executors.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(found)
        return found.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a "
            "folder shared by all executors")
    local = tempfile.mkdtemp(prefix="scanlake-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, job: str, stable: bool = True) -> str:
    """A folder for one job's output under the shared folder.

    ``stable`` folders keep their name between runs, so that a rerun
    replaces what an earlier run wrote; otherwise the folder is new.
    """
    base = shared_dir(spark)
    name = job if stable else f"{job}-{uuid.uuid4().hex[:12]}"
    return f"{base}/scanlake/{name}"


@contextmanager
def unsorted_folders(spark: SparkSession, files: int = 32) -> Iterator[None]:
    """Writes split into folders keep up to ``files`` files open in a task instead of sorting its rows by folder first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(files))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Remove the folder ``path``, which the caller has just written, when the Spark application ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written and read back, for steps that would each compute it again; removed when the application ends."""
    spark = df.sparkSession
    path = run_folder(spark, name, stable=False)
    df.write.option("compression", "zstd").parquet(path)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str | None:
    """The local file system path of ``path``, or None for remote schemes."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[5:]
    if "://" in path:
        return None
    return os.path.abspath(path)
