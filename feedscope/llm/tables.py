"""Reading inputs and keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from feedscope.sources.sinks import shared_dir


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{table}.parquet")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new path under the shared folder, used by one run only."""
    return shared_dir(spark, f"{name}-{uuid.uuid4().hex}")


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read again: later steps survive a lost executor
    without computing it anew, and use it several times at the cost of a scan."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
