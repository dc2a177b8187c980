"""Jobs over a fact store answer exactly as over the plain tables."""

from __future__ import annotations

import pytest

import compare
from dockflow.plans import jobs, jobs_sql
from dockflow.sources import store
from dockflow.sources.tables import load_table

STORE_JOBS = [
    "SYSTEM_ACTIVITY", "SYSTEM_SERIES_LAST", "STATION_OVERVIEW", "RANK_BY_ACTIVITY", "STATUS_COUNTS",
    "STATION_ACTIVITY", "STATION_META", "STATION_NAME", "STATION_PATTERN", "STATION_SERIES_LAST",
    "STATION_LOCATIONS", "MAP_LAYER", "REFRESH_BOARD_WITH_NEW", "SNAPSHOT_COUNTS", "STATION_TRIPS",
    "STATION_TRIPS_FULL", "TRIPS_IN_RANGE", "VALID_TRIPS",
]


@pytest.fixture(scope="module")
def store_root(spark, data_dir, tmp_path_factory):
    src = f"{data_dir}/sf0.01"
    root = str(tmp_path_factory.mktemp("store-jobs") / "store")
    jobs.migrate_store(spark, src, root)
    store.append_trips(load_table(spark, src, "trips"), root)
    return root


def test_a_store_is_recognised(spark, data_dir, store_root):
    assert jobs.is_store(spark, store_root)
    assert not jobs.is_store(spark, f"{data_dir}/sf0.01")


@pytest.mark.parametrize("name", STORE_JOBS)
def test_store_job_matches_plain_tables(spark, data_dir, store_root, name):
    df = getattr(jobs, name.lower() + "_job")(spark, store_root)
    rows = df.collect()
    ref_cols, ref_rows = compare.duckdb_rows(f"{data_dir}/sf0.01", getattr(jobs_sql, name))
    assert compare.diff(df.columns, rows, ref_cols, ref_rows) is None
