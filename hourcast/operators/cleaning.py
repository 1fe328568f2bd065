"""Deduplication and cleaning of landed readings.

A location and hour can land several times; the last arrival (highest ``ingest_seq``) is the valid
one. Deduplication groups by the full key ``(location_id, timestamp)``, never by location alone: one
location (such as ``default``) can hold a large share of all rows with many arrivals per hour, and the
hour in the key spreads it over many tasks. The aggregate is partial, so repeats that land in the same
input split are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.expressions import nan_to_null
from hourcast.schemas import KEY, POLLUTANTS, READINGS_SCHEMA

READING_COLS = [f.name for f in READINGS_SCHEMA.fields]

# Column types whose aggregation buffers are fixed-width.
FIXED_WIDTH = {"bigint", "int", "smallint", "tinyint", "double", "float", "boolean", "timestamp", "date",
               "timestamp_ntz"}


def latest_per_key(df: DataFrame, keys: Sequence[str] = KEY, order: str = "ingest_seq",
                   count_as: str | None = None) -> DataFrame:
    """One row per key: the row with the highest ``order`` value, all columns unchanged.

    ``count_as`` adds the number of rows the key had. Not ``dropDuplicates``, which keeps an arbitrary
    row.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    counts = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    types = dict(df.dtypes)
    if all(types[c] in FIXED_WIDTH for c in others + [order]):
        # One max_by per column keeps every aggregation buffer fixed-width, so Spark can use a
        # code-generated hash aggregate (partial before the shuffle, final after) instead of sorting.
        out = df.groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in others], *counts)
    else:
        out = (df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_last"), *counts)
               .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in others], *([count_as] if count_as else [])))
    return out.select(*df.columns, *([count_as] if count_as else []))


def nan_as_null(df: DataFrame, cols: Sequence[str] = POLLUTANTS) -> DataFrame:
    """Turn NaN into NULL in the given DOUBLE columns."""
    return df.withColumns({c: nan_to_null(c) for c in cols})


def valid_reading() -> F.Column:
    """The cleaning rule: AQI category 1..5 (NULL fails) and no negative pollutant (NULL passes)."""
    cond = F.col("aqi").between(1, 5)
    for c in POLLUTANTS:
        cond = cond & (F.col(c).isNull() | (F.col(c) >= 0))
    return F.coalesce(cond, F.lit(False))


def apply_cleaning_rules(df: DataFrame) -> DataFrame:
    """Category-range and non-negative rules over rows whose NaN are already NULL."""
    return df.where(valid_reading())


def basic_cleaning(readings: DataFrame) -> DataFrame:
    """One valid row per location and hour.

    The last arrival wins first; then NaN becomes NULL and the rules apply, so an invalid last arrival
    drops its hour even when an earlier arrival was valid.
    """
    latest = latest_per_key(readings.select(*KEY, *POLLUTANTS, "aqi", "ingest_seq"))
    return apply_cleaning_rules(nan_as_null(latest)).select(*KEY, *POLLUTANTS, "aqi", "ingest_seq")


def readings_compaction(readings: DataFrame) -> DataFrame:
    """The landed readings with one row per location and hour, the last arrival, values as landed."""
    return latest_per_key(readings.select(*READING_COLS)).select(*READING_COLS)


def reading_quality_counts(readings: DataFrame) -> DataFrame:
    """Per location: all rows, repeats, and current rows failing each cleaning rule."""
    current = nan_as_null(latest_per_key(readings.select(*KEY, *POLLUTANTS, "aqi", "ingest_seq"),
                                         count_as="n_arrivals"))
    negative = F.lit(False)
    missing = F.lit(False)
    for c in POLLUTANTS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
        missing = missing | F.col(c).isNull()
    return (current.groupBy("location_id").agg(
        F.sum("n_arrivals").alias("n_rows"),
        F.count(F.lit(1)).alias("n_current"),
        F.count_if(F.col("aqi").isNull()).alias("n_aqi_null"),
        F.count_if(F.col("aqi").isNotNull() & ~F.col("aqi").between(1, 5)).alias("n_aqi_out_of_range"),
        F.count_if(negative).alias("n_negative"),
        F.count_if(missing).alias("n_pollutant_missing"),
        F.count_if(valid_reading()).alias("n_valid"))
        .select("location_id", F.col("n_rows").cast("long"),
                (F.col("n_rows") - F.col("n_current")).cast("long").alias("n_repeats"),
                "n_aqi_null", "n_aqi_out_of_range", "n_negative", "n_pollutant_missing", "n_valid"))


def reading_corrections(readings: DataFrame) -> DataFrame:
    """Location-hours that arrived more than once, and whether later arrivals changed any value.

    NULL equals NULL and NaN equals NaN; either differs from a number. Per column the group keeps NULL
    and NaN counts plus the numeric minimum and maximum, all partial aggregates.
    """
    measures = POLLUTANTS + ["aqi"]
    aggs = [F.count(F.lit(1)).alias("n_arrivals"),
            F.min("ingest_seq").alias("first_seq"), F.max("ingest_seq").alias("last_seq"),
            F.min_by("received_at", "ingest_seq").alias("first_received"),
            F.max_by("received_at", "ingest_seq").alias("last_received")]
    changed_terms = []
    for c in measures:
        v = F.col(c).cast("double")
        aggs += [F.count_if(v.isNull()).alias(f"_null_{c}"),
                 F.count_if(F.isnan(v)).alias(f"_nan_{c}"),
                 F.min(nan_to_null(v)).alias(f"_min_{c}"),
                 F.max(nan_to_null(v)).alias(f"_max_{c}")]
    grouped = readings.groupBy(*KEY).agg(*aggs).where(F.col("n_arrivals") >= 2)
    n = F.col("n_arrivals")
    for c in measures:
        nulls, nans = F.col(f"_null_{c}"), F.col(f"_nan_{c}")
        changed_terms.append(((nulls > 0) & (nulls < n)) | ((nans > 0) & (nans < n))
                             | F.coalesce(F.col(f"_min_{c}") != F.col(f"_max_{c}"), F.lit(False)))
    changed = changed_terms[0]
    for t in changed_terms[1:]:
        changed = changed | t
    return grouped.select(*KEY, "n_arrivals", "first_seq", "last_seq", "first_received", "last_received",
                          changed.alias("values_changed"))


# Reference results in DuckDB SQL over the landed tables (views named after the tables).

_NULLIF_NAN = ",\n  ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in POLLUTANTS)
_VALID = " AND ".join(["aqi BETWEEN 1 AND 5"] + [f"({c} IS NULL OR {c} >= 0)" for c in POLLUTANTS])

LATEST_READINGS_SQL = """
SELECT * FROM air_readings
QUALIFY row_number() OVER (PARTITION BY location_id, "timestamp" ORDER BY ingest_seq DESC) = 1
"""

BASIC_CLEANING_SQL = f"""
SELECT * FROM (
  SELECT location_id, "timestamp", {_NULLIF_NAN}, aqi, ingest_seq
  FROM ({LATEST_READINGS_SQL}) latest
) t
WHERE {_VALID}
"""

READINGS_COMPACTION_SQL = f"""
SELECT ingest_seq, location_id, "timestamp", co, no, no2, o3, so2, pm2_5, pm10, nh3, aqi, received_at
FROM ({LATEST_READINGS_SQL}) latest
"""

READING_QUALITY_COUNTS_SQL = f"""
WITH counts AS (
  SELECT location_id, count(*) AS n_rows FROM air_readings GROUP BY location_id
), cur AS (
  SELECT location_id, "timestamp", {_NULLIF_NAN}, aqi FROM ({LATEST_READINGS_SQL}) latest
)
SELECT c.location_id, c.n_rows,
  c.n_rows - count(*) AS n_repeats,
  count(*) FILTER (WHERE aqi IS NULL) AS n_aqi_null,
  count(*) FILTER (WHERE aqi IS NOT NULL AND aqi NOT BETWEEN 1 AND 5) AS n_aqi_out_of_range,
  count(*) FILTER (WHERE {' OR '.join(f'{c} < 0' for c in POLLUTANTS)}) AS n_negative,
  count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in POLLUTANTS)}) AS n_pollutant_missing,
  count(*) FILTER (WHERE {_VALID}) AS n_valid
FROM cur JOIN counts c USING (location_id)
GROUP BY c.location_id, c.n_rows
"""

_DIFFERS = " OR ".join(
    f"(count(*) FILTER (WHERE {c} IS NULL) BETWEEN 1 AND count(*) - 1)"
    f" OR (count(*) FILTER (WHERE isnan({c})) BETWEEN 1 AND count(*) - 1)"
    f" OR coalesce(min(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"
    f" <> max(CASE WHEN isnan({c}) THEN NULL ELSE {c} END), false)"
    for c in POLLUTANTS + ["CAST(aqi AS DOUBLE)"])

READING_CORRECTIONS_SQL = f"""
SELECT location_id, "timestamp", count(*) AS n_arrivals,
  min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq,
  arg_min(received_at, ingest_seq) AS first_received,
  arg_max(received_at, ingest_seq) AS last_received,
  ({_DIFFERS}) AS values_changed
FROM air_readings
GROUP BY location_id, "timestamp"
HAVING count(*) >= 2
"""
