"""Reading reports: monthly and daily summaries, top-k, country roll-ups, profiles and staleness.

Aggregations run partial (map-side) before their shuffle; joins to the location registry happen after
reducing readings to one row per location and day, so the join input is small whatever the size of
the readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.expressions import calendar_columns, category_label, utc_date
from hourcast.operators.cleaning import BASIC_CLEANING_SQL, LATEST_READINGS_SQL, latest_per_key
from hourcast.operators.features import rolling_mean, series_window
from hourcast.schemas import KEY, POLLUTANTS


def _month(ts: str = "timestamp") -> F.Column:
    return F.trunc(utc_date(ts), "month")


def monthly_location_summary(clean: DataFrame) -> DataFrame:
    """Per location and UTC month: hours, mean/min/max AQI, mean PM2.5 and the share of poor hours."""
    return (clean.groupBy("location_id", _month().alias("month"))
            .agg(F.count(F.lit(1)).alias("n_hours"), F.avg("aqi").alias("mean_aqi"),
                 F.min("aqi").alias("min_aqi"), F.max("aqi").alias("max_aqi"),
                 F.avg("pm2_5").alias("mean_pm2_5"),
                 F.avg(F.when(F.col("aqi") >= 4, 1.0).otherwise(0.0)).alias("poor_share")))


def worst_locations_topk(clean: DataFrame, k: int = 10, min_hours: int = 24) -> DataFrame:
    """Each month's ``k`` locations with the highest mean AQI among those with ``min_hours`` rows.

    The limit is the feature: a top-k report. ``row_number() <= k`` lets Spark keep only k rows per
    month and partition before the shuffle.
    """
    monthly = (clean.groupBy(_month().alias("month"), "location_id")
               .agg(F.avg("aqi").alias("mean_aqi"), F.count(F.lit(1)).alias("n_hours"))
               .where(F.col("n_hours") >= min_hours))
    w = Window.partitionBy("month").orderBy(F.col("mean_aqi").desc(), F.col("location_id").asc())
    return (monthly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int"), "location_id", "mean_aqi", "n_hours"))


def country_daily_aqi(clean: DataFrame, locations: DataFrame) -> DataFrame:
    """Per country and UTC date: locations reporting, clean hours, mean and maximum AQI.

    Readings are first reduced to one row per location and date; that small table is then joined to
    the registry (one row per location). Unknown locations and NULL countries form the NULL country
    group.
    """
    per_loc = (clean.groupBy("location_id", utc_date("timestamp").alias("date"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("aqi").alias("s"), F.max("aqi").alias("mx")))
    registry = locations.select("location_id", "country_code")
    joined = per_loc.join(registry, "location_id", "left")
    return (joined.groupBy("country_code", "date")
            .agg(F.countDistinct("location_id").alias("n_locations"), F.sum("n").alias("n_hours"),
                 (F.sum("s") / F.sum("n")).alias("mean_aqi"), F.max("mx").alias("max_aqi"))
            .select("country_code", "date", "n_locations", F.col("n_hours").cast("long"), "mean_aqi",
                    "max_aqi"))


def diurnal_weekly_profile(clean: DataFrame) -> DataFrame:
    """Mean AQI and PM2.5 per location, weekday (Monday 0) and hour of day, in UTC."""
    cal = calendar_columns("timestamp")
    return (clean.groupBy("location_id", cal["day_of_week"].alias("day_of_week"), cal["hour"].alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("aqi").alias("mean_aqi"),
                 F.avg("pm2_5").alias("mean_pm2_5")))


def daily_aqi_category(readings: DataFrame) -> DataFrame:
    """Per location and day: mean AQI, its category and the mean 24-row rolling AQI.

    The rolling mean runs over all deduplicated rows (invalid values count); the day's figures use
    rows with AQI 1..5 only.
    """
    latest = latest_per_key(readings.select(*KEY, "aqi", "ingest_seq")).select(*KEY, "aqi")
    rolled = latest.withColumn("aqi_roll_24h", rolling_mean("aqi", series_window()))
    kept = rolled.where(F.col("aqi").between(1, 5))
    daily = (kept.groupBy("location_id", utc_date("timestamp").alias("date"))
             .agg(F.count(F.lit(1)).alias("n_hours"), F.avg("aqi").alias("mean_aqi"),
                  F.avg("aqi_roll_24h").alias("mean_roll_24h")))
    return daily.select("location_id", "date", "n_hours", "mean_aqi",
                        category_label("mean_aqi").alias("category"), "mean_roll_24h")


def stale_locations(locations: DataFrame, readings: DataFrame, as_of: dt.datetime,
                    stale_after_hours: float = 24.0) -> DataFrame:
    """Active locations, hours since their latest reading at ``as_of``, and whether that is stale."""
    last = readings.groupBy("location_id").agg(F.max("timestamp").alias("last_timestamp"))
    active = locations.where(F.col("active_to").isNull()).select("location_id")
    hours = (F.lit(as_of.timestamp()) - F.unix_micros("last_timestamp").cast("double") / 1e6) / 3600.0
    return (active.join(last, "location_id", "left")
            .select("location_id", "last_timestamp", hours.alias("hours_since"))
            .withColumn("stale", F.col("hours_since").isNull() | (F.col("hours_since") > stale_after_hours)))


def readings_head(clean: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` clean readings in series order (location in code-point order, then time).

    ``orderBy(...).limit(n)`` plans as a top-n per partition, not a full sort.
    """
    head = clean.orderBy("location_id", "timestamp").limit(n)
    w = Window.orderBy("location_id", "timestamp")
    return head.select(F.row_number().over(w).cast("int").alias("position"), *KEY, *POLLUTANTS, "aqi")


def daily_observed_trend(features: DataFrame, last_rows: int = 720) -> DataFrame:
    """Daily mean stored AQI over each location's last ``last_rows`` rows (uncleaned)."""
    w = Window.partitionBy("location_id").orderBy(F.col("timestamp").desc())
    tail = (features.select(*KEY, "aqi").withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= last_rows))
    return (tail.groupBy("location_id", utc_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("aqi").alias("mean_aqi")))


# Reference results in DuckDB SQL.

_DATE = "CAST(timezone('UTC', \"timestamp\") AS DATE)"
_MONTH = "CAST(date_trunc('month', timezone('UTC', \"timestamp\")) AS DATE)"

MONTHLY_LOCATION_SUMMARY_SQL = f"""
SELECT location_id, {_MONTH} AS month, count(*) AS n_hours, avg(aqi) AS mean_aqi, min(aqi) AS min_aqi,
  max(aqi) AS max_aqi, avg(pm2_5) AS mean_pm2_5, avg(CASE WHEN aqi >= 4 THEN 1.0 ELSE 0.0 END) AS poor_share
FROM ({BASIC_CLEANING_SQL}) c GROUP BY 1, 2
"""

WORST_LOCATIONS_TOPK_SQL = f"""
WITH m AS (
  SELECT {_MONTH} AS month, location_id, avg(aqi) AS mean_aqi, count(*) AS n_hours
  FROM ({BASIC_CLEANING_SQL}) c GROUP BY 1, 2 HAVING count(*) >= 24
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY mean_aqi DESC, location_id COLLATE "binary" ASC)
                 AS INTEGER) AS rank
  FROM m
)
SELECT month, rank, location_id, mean_aqi, n_hours FROM r WHERE rank <= 10
"""

COUNTRY_DAILY_AQI_SQL = f"""
SELECT l.country_code, {_DATE.replace('"timestamp"', 'c."timestamp"')} AS date,
  count(DISTINCT c.location_id) AS n_locations, count(*) AS n_hours, avg(c.aqi) AS mean_aqi,
  max(c.aqi) AS max_aqi
FROM ({BASIC_CLEANING_SQL}) c LEFT JOIN locations l ON l.location_id = c.location_id
GROUP BY 1, 2
"""

DIURNAL_WEEKLY_PROFILE_SQL = f"""
SELECT location_id, CAST(isodow(timezone('UTC', "timestamp")) - 1 AS INTEGER) AS day_of_week,
  CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour, count(*) AS n, avg(aqi) AS mean_aqi,
  avg(pm2_5) AS mean_pm2_5
FROM ({BASIC_CLEANING_SQL}) c GROUP BY 1, 2, 3
"""

DAILY_AQI_CATEGORY_SQL = f"""
WITH r AS (
  SELECT location_id, "timestamp", aqi,
    CASE WHEN count(aqi) OVER w >= 12 THEN avg(CAST(aqi AS DOUBLE)) OVER w END AS roll
  FROM ({LATEST_READINGS_SQL}) l
  WINDOW w AS (PARTITION BY location_id ORDER BY "timestamp" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
), d AS (
  SELECT location_id, {_DATE} AS date, count(*) AS n_hours, avg(aqi) AS mean_aqi, avg(roll) AS mean_roll_24h
  FROM r WHERE aqi BETWEEN 1 AND 5 GROUP BY 1, 2
)
SELECT location_id, date, n_hours, mean_aqi,
  ['Good', 'Fair', 'Moderate', 'Poor', 'Very Poor'][greatest(1, least(5, CAST(round_even(mean_aqi, 0) AS INTEGER)))]
    AS category,
  mean_roll_24h
FROM d
"""

STALE_LOCATIONS_SQL = """
WITH last AS (SELECT location_id, max("timestamp") AS last_timestamp FROM air_readings GROUP BY 1)
SELECT l.location_id, last.last_timestamp,
  (epoch(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch(last.last_timestamp)) / 3600.0 AS hours_since,
  last.last_timestamp IS NULL
    OR (epoch(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch(last.last_timestamp)) / 3600.0 > 24 AS stale
FROM locations l LEFT JOIN last USING (location_id)
WHERE l.active_to IS NULL
"""

READINGS_HEAD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY location_id COLLATE "binary", "timestamp") AS INTEGER) AS position,
  location_id, "timestamp", co, no, no2, o3, so2, pm2_5, pm10, nh3, aqi
FROM ({BASIC_CLEANING_SQL}) c
ORDER BY location_id COLLATE "binary", "timestamp" LIMIT 5
"""

DAILY_OBSERVED_TREND_SQL = f"""
WITH t AS (
  SELECT * FROM aqi_features
  QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY "timestamp" DESC) <= 720
)
SELECT location_id, {_DATE} AS date, count(*) AS n_rows, avg(aqi) AS mean_aqi FROM t GROUP BY 1, 2
"""
