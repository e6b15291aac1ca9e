"""Each job that has DuckDB SQL beside its code must return exactly what the SQL returns (DuckDB)."""

import glob
import math
import os

import duckdb
import pytest

from reelhouse.plans import build_jobs, extract_jobs, load_jobs, track_jobs

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "reelhouse", "plans")
SQL_FILES = sorted(glob.glob(os.path.join(SQL_DIR, "*.sql")))
TABLES = ["flow_runs", "listing_pages", "review_pages", "api_payloads"]


def _job(name):
    for module in (build_jobs, extract_jobs, load_jobs, track_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = None if math.isnan(v) else round(v, 9)
        out.append(v)
    return tuple(out)


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return sorted((_norm(r) for r in con.execute(sql).fetchall()), key=repr)


@pytest.mark.parametrize("path", SQL_FILES, ids=[os.path.basename(p)[:-4] for p in SQL_FILES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_job_equals_duckdb_sql(spark, data_dir, which, path):
    folder = os.path.join(data_dir, which)
    name = os.path.basename(path)[:-4]
    with open(path) as f:
        expected = duck_rows(folder, f.read())
    got = sorted((_norm(tuple(r)) for r in _job(name)(spark, folder).collect()), key=repr)
    assert got == expected
