"""The shared work folder is left as it was found."""

from __future__ import annotations

import os
import subprocess
import sys
import time

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from scanlake.config import delete_at_exit, run_folder

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false") \\
    .config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
for name in ("kept", "passing"):
    path = run_folder(spark, name)
    spark.range(3).write.parquet(path)
    if name == "passing":
        delete_at_exit(spark, path)
        assert spark.read.parquet(path).count() == 3
spark.stop()
"""


def test_intermediate_tables_go_with_the_application(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", SCRIPT, str(tmp_path)], check=True, cwd=root, timeout=120)
    written = tmp_path / "scanlake"
    for _ in range(100):  # the JVM may end a little later
        if not (written / "passing").exists():
            break
        time.sleep(0.1)
    assert sorted(p.name for p in written.iterdir()) == ["kept"]
