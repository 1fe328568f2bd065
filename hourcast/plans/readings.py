"""Jobs over landed readings: cleaning, compaction, quality, series structure and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators import cleaning, features, profiles, reports, series
from hourcast.schemas import READINGS_SCHEMA
from hourcast.session import new_work_dir
from hourcast.sources.tables import read_table

AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "air_readings")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.basic_cleaning(_readings(spark, data_dir))


def basic_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid row per location and hour (last arrival wins, then range and sign rules)."""
    return _clean(spark, data_dir)


def readings_compaction(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the compacted readings (last arrival per key, values as landed), replacing any previous
    compaction at ``out_path``, and return the written table.

    A full rewrite, so the table is not date-partitioned; each task writes one file sorted by key.
    """
    out_path = out_path or new_work_dir(spark, "readings_compaction") + "/readings_compacted"
    compacted = cleaning.readings_compaction(_readings(spark, data_dir))
    (compacted.sortWithinPartitions("location_id", "timestamp")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(out_path))
    return spark.read.schema(READINGS_SCHEMA).parquet(out_path)


def reading_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.reading_quality_counts(_readings(spark, data_dir))


def reading_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.reading_corrections(_readings(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.series_gaps(_readings(spark, data_dir))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_completeness(_readings(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.pollution_episodes(_clean(spark, data_dir))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.category_transitions(_clean(spark, data_dir))


def worst_locations_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.worst_locations_topk(_clean(spark, data_dir))


def monthly_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_location_summary(_clean(spark, data_dir))


def country_daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_daily_aqi(_clean(spark, data_dir), read_table(spark, data_dir, "locations"))


def diurnal_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.diurnal_weekly_profile(_clean(spark, data_dir))


def daily_aqi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_aqi_category(_readings(spark, data_dir))


def stale_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stale_locations(read_table(spark, data_dir, "locations"), _readings(spark, data_dir), AS_OF)


def readings_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.readings_head(_clean(spark, data_dir))


def daily_observed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_observed_trend(read_table(spark, data_dir, "aqi_features"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.column_profile(_readings(spark, data_dir))


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.column_profile_approx(_readings(spark, data_dir))


def pollutant_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.pollutant_quantiles_approx(_clean(spark, data_dir))


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.arrival_lag_quantiles(_readings(spark, data_dir))


def aqi_change_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.aqi_change_zero_filled(_readings(spark, data_dir))


def stored_feature_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.stored_feature_mismatches(read_table(spark, data_dir, "aqi_features"))
