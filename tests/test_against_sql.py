"""Every job whose result SQL can state is compared with DuckDB on the same tables."""

import collections
import os

import duckdb
import pytest

from feedscope.plans import jobs, oracle
from feedscope.streaming import jobs as stream_jobs

FOLDERS = ["sf0.01", "odd"]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def _job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(oracle.statements()))
def test_job_equals_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    for table in ("articles", "search_docs", "fetch_ids", "article_changes"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{base}/{table}.parquet'")
    expected = collections.Counter(tuple(_norm(x) for x in r) for r in con.execute(oracle.statements()[name]).fetchall())
    got = collections.Counter(tuple(_norm(x) for x in r) for r in _job(name)(spark, base).collect())
    assert got == expected, (list((got - expected).elements())[:3], list((expected - got).elements())[:3])
