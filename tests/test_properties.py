"""Properties: report arithmetic, and station keys against exact decimal rounding."""

from __future__ import annotations

import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockflow.functions import station_key
from dockflow.plans import jobs


def test_report_parts_add_up_to_capacity(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    report = jobs.status_report_job(spark, src)
    facts = jobs.status_table(spark, src).where(F.col("statusKey") == 1)
    # Snapshots whose in-service rows all carry the three counts.
    gap = F.col("availableBikes").isNull() | F.col("availableDocks").isNull() | F.col("totalDocks").isNull()
    incomplete = facts.where(gap).select("stamp").distinct()
    complete = report.join(incomplete, "stamp", "left_anti").where(F.col("totalDocks").isNotNull())
    broken = complete.where(F.col("availBikes") + F.col("availDocks") + F.col("nullDocks") != F.col("totalDocks"))
    assert complete.count() > 0
    assert broken.count() == 0


def _expected(lat: decimal.Decimal, lon: decimal.Decimal):
    if lat < 0 or lon > 0:
        return None
    q = decimal.Decimal(1)
    a = int((lat * 1000).quantize(q, rounding=decimal.ROUND_HALF_UP))
    b = int((-lon * 1000).quantize(q, rounding=decimal.ROUND_HALF_UP))
    return int(f"{a}{b}")


coordinate = st.one_of(
    st.decimals(min_value=-90, max_value=90, places=8, allow_nan=False, allow_infinity=False),
    # Exact ties at the third decimal.
    st.integers(min_value=-180000, max_value=180000).map(lambda k: decimal.Decimal(k) / 1000 + decimal.Decimal("0.0005")),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(coordinate, coordinate), min_size=200, max_size=200))
def test_station_key_matches_exact_rounding(spark, pairs):
    df = spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "lat string, lon string")
    got = [r[0] for r in df.select(station_key(F.col("lat"), F.col("lon"))).collect()]
    assert got == [_expected(a, b) for a, b in pairs]
