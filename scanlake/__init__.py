"""Scan quality analytics on Spark.

The library loads the raw inputs of a multi-site imaging quality-control
workload (a participant registry export, archive session logs and the
per-scan metric files of an image-quality tool), reconciles them into
cleaned scan tables and one long metric table, and answers the interactive
and batch questions a study team asks of them.  Every job is a plain
function from DataFrames (or a data folder) to a DataFrame, built from
Spark's own expressions so that Catalyst can push filters and prune columns
down to the scans.

Packages:

* ``sources``   - readers and writers for the table, CSV and TSV inputs.
* ``functions`` - column expressions: identifier parsing, recoding, rules.
* ``operators`` - general relational building blocks and distributed
  order statistics (exact box statistics, ranks, histograms).
* ``plans``     - the cleaning pipeline and the queries built on it.
* ``streaming`` - incremental and streaming versions of the loads.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
