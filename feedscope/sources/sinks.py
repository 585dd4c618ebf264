"""Writers for job results.

All writers overwrite their target folder. Spark's file committer only makes
output visible when the job commits, and an overwrite replaces whatever an
earlier, stopped attempt left behind, so a rerun always leaves exactly one
copy of each row.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write ``df`` as Parquet to ``path``, replacing any earlier output."""
    if partitions is not None:
        df = df.repartition(partitions)
    df.write.mode("overwrite").parquet(path)


def write_postings(postings: DataFrame, path: str) -> None:
    """Write a postings table as produced by ``operators.postings.postings``.

    That DataFrame is already range-partitioned on (term, search_id) and
    sorted inside each partition, so each file covers a narrow term range
    and Parquet min/max statistics let a term lookup skip most row groups.
    """
    postings.write.mode("overwrite").parquet(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, keeping NULL columns as ``null``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def shared_dir(spark: SparkSession, name: str) -> str:
    """A folder for intermediate or result tables, under the checkpoint dir.

    The cluster names its shared folder in ``spark.checkpoint.dir``. Without
    it, a local session gets a fresh folder under the system temp dir (one
    machine, so local disk is shared by all executors); any other session
    must set the option.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="feedscope-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under a new shared folder and read again.

    Later steps use it several times, or go on after a lost executor, without
    computing it anew.
    """
    path = shared_dir(df.sparkSession, f"{name}/{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
