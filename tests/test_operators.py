"""Operators on small frames built here, with values worked out by hand.

All inputs are made up for these tests: a 60-hour ramp for one location, and short edge cases.
"""

from __future__ import annotations

import datetime as dt

import pytest

from hourcast.functions.expressions import calendar_columns, category_label, coerce_numeric
from hourcast.operators import cleaning
from hourcast.schemas import FEATURE_COLS, POLLUTANTS, READINGS_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def reading(i, aqi, pm2_5=None, seq=None, loc="loc_a", others=1.0, hour=None):
    ts = T0 + dt.timedelta(hours=i if hour is None else hour)
    vals = {c: others for c in POLLUTANTS}
    vals["pm2_5"] = pm2_5
    return (seq if seq is not None else i, loc, ts, *[vals[c] for c in POLLUTANTS], aqi, ts)


def ramp(spark, skip=(), pm_null=()):
    rows = [reading(i, 1 + i % 5, None if i in pm_null else 10.0 + i) for i in range(60) if i not in skip]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def by_hour(df):
    return {int((r["timestamp"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds() // 3600): r
            for r in df.collect()}


def test_weekday_and_weekend(spark):
    days = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in (5, 6, 7, 8)]
    df = spark.createDataFrame([(d,) for d in days], "timestamp TIMESTAMP")
    cal = df.select(*[v.alias(k) for k, v in calendar_columns("timestamp").items()]).collect()
    assert [r["day_of_week"] for r in cal] == [4, 5, 6, 0]
    assert [r["is_weekend"] for r in cal] == [0, 1, 1, 0]


def test_category_label_rounds_half_to_even_and_keeps_null(spark):
    df = spark.createDataFrame([(v,) for v in (0.2, 1.5, 2.5, 3.5, 4.5, 7.0, None)], "v DOUBLE")
    got = [r[0] for r in df.select(category_label("v")).collect()]
    assert got == ["Good", "Fair", "Fair", "Poor", "Poor", "Very Poor", None]


def test_coerce_numeric(spark):
    df = spark.createDataFrame([(" 1.5 ",), ("x",), ("NaN",), ("Infinity",), (None,), ("-1",)], "v STRING")
    assert [r[0] for r in df.select(coerce_numeric("v")).collect()] == [1.5, None, None, None, None, -1.0]


def test_cleaning_rules_order_and_ranges(spark):
    rows = [reading(0, 0, 1.0), reading(1, 1, 1.0), reading(2, 5, 1.0), reading(3, 6, 1.0), reading(4, None, 1.0),
            reading(5, 3, -1.0), reading(6, 3, None),
            # the last arrival of hour 7 is invalid, so the hour goes although an earlier arrival was valid
            reading(7, 3, 1.0, seq=100), reading(7, 9, 1.0, seq=101),
            reading(8, 2, float("nan"))]
    clean = by_hour(cleaning.basic_cleaning(spark.createDataFrame(rows, READINGS_SCHEMA)))
    assert sorted(clean) == [1, 2, 6, 8]
    assert clean[8]["pm2_5"] is None


def test_feature_order_is_fixed():
    assert FEATURE_COLS[:8] == POLLUTANTS and FEATURE_COLS[-1] == "pm2_5_roll_24h" and len(FEATURE_COLS) == 19


def test_exact_quantiles_match_brute_force_under_a_hot_value(spark):
    import numpy as np
    from hourcast.operators.profiles import exact_column_quantiles

    rng = np.random.default_rng(7)
    n = 3000
    a = rng.normal(50.0, 20.0, n).round(1)
    a[: n // 3] = 7.0  # one value in a third of all rows
    a[5] = float("nan")
    rows = [(None if i % 97 == 0 else float(a[i]), None, 4.0, float(i % 11)) for i in range(n)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(6)
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    # Keep every range partition, so ranks cross partition boundaries on this small input.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        got = {r["column"]: r["quantiles"] for r in exact_column_quantiles(df, ["a", "b", "c", "d"], qs).collect()}
    finally:
        spark.conf.set(key, before)
    assert "b" not in got  # no value to rank
    for col, idx in (("a", 0), ("c", 2), ("d", 3)):
        vals = np.array([r[idx] for r in rows if r[idx] is not None and not np.isnan(r[idx])])
        assert got[col] == pytest.approx(list(np.quantile(vals, qs)), rel=1e-12, abs=1e-12), col
