"""Repeated and resumed runs, dirty payloads and models that are loaded again, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pytest

from hourcast.functions.expressions import category_label
from hourcast.schemas import  POLLUTANTS, READINGS_SCHEMA

UTC = dt.timezone.utc
START = dt.datetime(2026, 1, 1, tzinfo=UTC)


def hours(spark, first: int, last: int, aqi: int = 2, seq: int = 0):
    rows = []
    for h in range(first, last):
        at = START + dt.timedelta(hours=h)
        row = {"ingest_seq": seq + h, "location_id": "a", "timestamp": at, "received_at": at, "aqi": aqi} | dict.fromkeys(POLLUTANTS, 1.0)
        rows.append(tuple(row[f] for f in READINGS_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def test_far_values_are_clamped(spark):
    rows = spark.createDataFrame([(1e10,), (-1e10,), (None,)], "v double").select(category_label("v").alias("c")).collect()
    assert [r.c for r in rows] == ["Very Poor", "Good", None]
