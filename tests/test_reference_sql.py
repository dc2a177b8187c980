"""Every job against its reference SQL, on the sample tables and the odd ones."""

from __future__ import annotations

import os

import pytest

import compare
from dockflow.plans import jobs, jobs_sql

NAMES = sorted(
    n for n in dir(jobs_sql)
    if n.isupper() and not n.startswith("_") and hasattr(jobs, n.lower() + "_job")
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    src = f"{data_dir}/{folder}"
    if not os.path.isdir(src):
        pytest.skip(f"no {folder} tables under TEST_DATA_DIR")
    df = getattr(jobs, name.lower() + "_job")(spark, src)
    rows = df.collect()
    ref_cols, ref_rows = compare.duckdb_rows(src, getattr(jobs_sql, name))
    assert compare.diff(df.columns, rows, ref_cols, ref_rows) is None
