"""A SparkSession configured the way the library's jobs expect.

Production clusters set their own options; this helper is for local runs,
command-line use and tests. Options of note:

* adaptive execution re-plans joins at run time (broadcasting a side only
  once its measured size is under the threshold) and coalesces or splits
  shuffle partitions, including skewed ones;
* the UI is off: a batch job needs no web server;
* Arrow batches for pandas UDFs are capped in rows, because one row can
  carry a whole compressed web page.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8,
    shuffle_partitions: int | None = None,
    app: str = "feedscope",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    parts = shuffle_partitions or cores
    builder = SparkSession.builder
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
