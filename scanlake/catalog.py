"""The registry of jobs by name, and the SQL that states their results."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from scanlake import jobs
from scanlake.plans import sql

#: Every public function of :mod:`scanlake.jobs`.
JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job for name, job in vars(jobs).items()
    if isfunction(job) and job.__module__ == jobs.__name__ and not name.startswith("_")
}


def result_sql() -> dict[str, str]:
    """Job name to the DuckDB SQL that returns the same rows."""
    out = {}
    for name in JOBS:
        const = name.upper() + "_SQL"
        if hasattr(sql, const):
            out[name] = getattr(sql, const)
    return out
