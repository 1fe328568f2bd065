"""Series structure: gaps, completeness, episodes of poor air and category transitions.

Each operator works on one row per location and hour, so a location's series is bounded by its time
span; windows partition by location and sort by time once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.expressions import utc_date
from hourcast.operators.cleaning import BASIC_CLEANING_SQL, basic_cleaning
from hourcast.schemas import KEY

HOUR = 3600


def _epoch(c: str) -> F.Column:
    return F.unix_micros(F.col(c)).cast("double") / 1e6


def series_gaps(readings: DataFrame) -> DataFrame:
    """Each stretch of missing hours between consecutive distinct timestamps of a location."""
    ts = readings.select(*KEY).distinct()
    w = Window.partitionBy("location_id").orderBy("timestamp")
    nxt = ts.withColumn("next_ts", F.lead("timestamp").over(w)).where(F.col("next_ts").isNotNull())
    diff_hours = (_epoch("next_ts") - _epoch("timestamp")) / HOUR
    return (nxt.where(diff_hours > 1)
            .select("location_id",
                    (F.col("timestamp") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
                    (F.col("next_ts") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
                    (F.ceil(diff_hours) - 1).cast("long").alias("missing_hours")))


def daily_completeness(readings: DataFrame) -> DataFrame:
    """Per location and UTC date over its active span: hours present, hours surviving cleaning."""
    present = (readings.select(*KEY).distinct()
               .groupBy("location_id", utc_date("timestamp").alias("date"))
               .agg(F.count(F.lit(1)).alias("hours_present")))
    valid = (basic_cleaning(readings).groupBy("location_id", utc_date("timestamp").alias("date"))
             .agg(F.count(F.lit(1)).alias("hours_valid")))
    span = (present.groupBy("location_id").agg(F.min("date").alias("d0"), F.max("date").alias("d1"))
            .select("location_id", F.explode(F.sequence("d0", "d1")).alias("date")))
    return (span.join(present, ["location_id", "date"], "left")
            .join(valid, ["location_id", "date"], "left")
            .select("location_id", "date",
                    F.coalesce("hours_present", F.lit(0)).cast("long").alias("hours_present"),
                    F.coalesce("hours_valid", F.lit(0)).cast("long").alias("hours_valid"),
                    (F.coalesce("hours_present", F.lit(0)) / F.lit(24.0)).alias("completeness")))


def _consecutive_hour(w) -> F.Column:
    prev = F.lag("timestamp").over(w)
    return F.coalesce(F.col("timestamp") == prev + F.expr("INTERVAL 1 HOUR"), F.lit(False))


def pollution_episodes(clean: DataFrame, threshold: int = 4) -> DataFrame:
    """Maximal runs of consecutive hours with AQI at or above ``threshold`` per location.

    Islands are numbered with a running sum of run starts; a missing or dropped hour ends a run.
    """
    poor = clean.where(F.col("aqi") >= threshold).select(*KEY, "aqi", "pm2_5")
    w = Window.partitionBy("location_id").orderBy("timestamp")
    starts = poor.withColumn("_new", F.when(_consecutive_hour(w), 0).otherwise(1))
    islands = starts.withColumn("_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (islands.groupBy("location_id", "_episode")
            .agg(F.min("timestamp").alias("start"), F.max("timestamp").alias("end"),
                 F.count(F.lit(1)).alias("hours"), F.max("aqi").alias("max_aqi"),
                 F.avg("pm2_5").alias("mean_pm2_5"))
            .select("location_id", "start", "end", "hours", "max_aqi", "mean_pm2_5"))


def category_transitions(clean: DataFrame) -> DataFrame:
    """Counts and shares of hour-to-hour AQI category transitions per location."""
    w = Window.partitionBy("location_id").orderBy("timestamp")
    pairs = (clean.select(*KEY, "aqi")
             .withColumns({"from_aqi": F.lag("aqi").over(w), "_step": _consecutive_hour(w)})
             .where(F.col("_step"))
             .select("location_id", "from_aqi", F.col("aqi").alias("to_aqi")))
    counts = pairs.groupBy("location_id", "from_aqi", "to_aqi").agg(F.count(F.lit(1)).alias("n"))
    per_from = Window.partitionBy("location_id", "from_aqi")
    return counts.select("location_id", "from_aqi", "to_aqi", "n",
                         (F.col("n") / F.sum("n").over(per_from)).alias("share"))


# Reference results in DuckDB SQL.

SERIES_GAPS_SQL = """
WITH ts AS (SELECT DISTINCT location_id, "timestamp" FROM air_readings),
nx AS (
  SELECT location_id, "timestamp",
    lead("timestamp") OVER (PARTITION BY location_id ORDER BY "timestamp") AS next_ts
  FROM ts
)
SELECT location_id, "timestamp" + INTERVAL 1 HOUR AS gap_start, next_ts - INTERVAL 1 HOUR AS gap_end,
  CAST(ceil((epoch(next_ts) - epoch("timestamp")) / 3600.0) - 1 AS BIGINT) AS missing_hours
FROM nx
WHERE next_ts IS NOT NULL AND (epoch(next_ts) - epoch("timestamp")) / 3600.0 > 1
"""

DAILY_COMPLETENESS_SQL = f"""
WITH present AS (
  SELECT location_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(DISTINCT "timestamp") AS hp
  FROM air_readings GROUP BY 1, 2
), valid AS (
  SELECT location_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(*) AS hv
  FROM ({BASIC_CLEANING_SQL}) c GROUP BY 1, 2
), span AS (
  SELECT location_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM present GROUP BY location_id
)
SELECT s.location_id, s.date, coalesce(p.hp, 0) AS hours_present, coalesce(v.hv, 0) AS hours_valid,
  coalesce(p.hp, 0) / 24.0 AS completeness
FROM span s LEFT JOIN present p USING (location_id, date) LEFT JOIN valid v USING (location_id, date)
"""

POLLUTION_EPISODES_SQL = f"""
WITH poor AS (
  SELECT location_id, "timestamp", aqi, pm2_5,
    CASE WHEN lag("timestamp") OVER (PARTITION BY location_id ORDER BY "timestamp") = "timestamp" - INTERVAL 1 HOUR
         THEN 0 ELSE 1 END AS is_start
  FROM ({BASIC_CLEANING_SQL}) c WHERE aqi >= 4
), isl AS (
  SELECT *, sum(is_start) OVER (PARTITION BY location_id ORDER BY "timestamp"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM poor
)
SELECT location_id, min("timestamp") AS start, max("timestamp") AS "end", count(*) AS hours,
  max(aqi) AS max_aqi, avg(pm2_5) AS mean_pm2_5
FROM isl GROUP BY location_id, ep
"""

CATEGORY_TRANSITIONS_SQL = f"""
WITH pairs AS (
  SELECT location_id, aqi AS to_aqi,
    lag(aqi) OVER (PARTITION BY location_id ORDER BY "timestamp") AS from_aqi,
    lag("timestamp") OVER (PARTITION BY location_id ORDER BY "timestamp") AS prev_ts, "timestamp"
  FROM ({BASIC_CLEANING_SQL}) c
), cnt AS (
  SELECT location_id, from_aqi, to_aqi, count(*) AS n FROM pairs
  WHERE prev_ts = "timestamp" - INTERVAL 1 HOUR GROUP BY 1, 2, 3
)
SELECT location_id, from_aqi, to_aqi, n, n / sum(n) OVER (PARTITION BY location_id, from_aqi) AS share
FROM cnt
"""
