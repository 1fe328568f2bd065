"""Declared schemas and the fixed column lists of the air-quality data model.

Every table is read with one of these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

# The eight pollutant concentrations reported per reading, in the provider's order.
POLLUTANTS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]

# Calendar features derived from the UTC timestamp.
CALENDAR_COLS = ["hour", "day", "month", "day_of_week", "is_weekend"]

# Engineered series features: change, lags and 24-row rolling means.
ENGINEERED_COLS = ["aqi_change", "aqi_lag_1h", "aqi_lag_24h", "pm2_5_lag_24h", "aqi_roll_24h",
                   "pm2_5_roll_24h"]

# The 19 model inputs, in the order models are trained and coefficients are stored.
FEATURE_COLS = POLLUTANTS + CALENDAR_COLS + ENGINEERED_COLS

KEY = ["location_id", "timestamp"]

# AQI category names for the provider's ordinal 1..5 scale.
CATEGORY_NAMES = ["Good", "Fair", "Moderate", "Poor", "Very Poor"]

# Candidate models: key, display name, candidate order (ties in score go to the earlier candidate).
CANDIDATES = [("ridge", "Ridge Regression", 1), ("rf", "Random Forest", 2), ("gbr", "Gradient Boosting", 3)]

DEFAULT_HORIZON = 24
ROLL_WINDOW = 24
ROLL_MIN_PERIODS = 12


def _fields(names, dtype):
    return [StructField(n, dtype, True) for n in names]


READINGS_SCHEMA = StructType(
    [StructField("ingest_seq", LongType()), StructField("location_id", StringType()),
     StructField("timestamp", TimestampType())]
    + _fields(POLLUTANTS, DoubleType())
    + [StructField("aqi", LongType()), StructField("received_at", TimestampType())])

LOCATIONS_SCHEMA = StructType([
    StructField("location_id", StringType()), StructField("name", StringType()),
    StructField("lat", DoubleType()), StructField("lon", DoubleType()),
    StructField("country_code", StringType()), StructField("active_from", TimestampType()),
    StructField("active_to", TimestampType())])

PAYLOADS_SCHEMA = StructType([
    StructField("payload_seq", LongType()), StructField("location_id", StringType()),
    StructField("fetched_at", TimestampType()), StructField("window_start", LongType()),
    StructField("window_end", LongType()), StructField("http_status", IntegerType()),
    StructField("payload", StringType())])

FEATURES_SCHEMA = StructType(
    [StructField("location_id", StringType()), StructField("timestamp", TimestampType())]
    + _fields(POLLUTANTS, DoubleType())
    + [StructField("aqi", LongType())]
    + _fields(CALENDAR_COLS, IntegerType())
    + _fields(ENGINEERED_COLS, DoubleType()))

FEATURE_TABLE_COLS = [f.name for f in FEATURES_SCHEMA.fields]

PREDICTIONS_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("model_key", StringType()),
    StructField("fold", IntegerType()), StructField("location_id", StringType()),
    StructField("timestamp", TimestampType()), StructField("actual", DoubleType()),
    StructField("predicted", DoubleType())])

FORECASTS_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("location_id", StringType()),
    StructField("issued_at", TimestampType()), StructField("model_name", StringType()),
    StructField("model_version", IntegerType()), StructField("step", IntegerType()),
    StructField("timestamp", TimestampType()), StructField("predicted_aqi", DoubleType())])

CATALOG_SCHEMA = StructType([
    StructField("name", StringType()), StructField("version", IntegerType()),
    StructField("model_path", StringType()), StructField("description", StringType()),
    StructField("rmse", DoubleType()), StructField("mae", DoubleType()), StructField("r2", DoubleType()),
    StructField("horizon_hours", IntegerType()), StructField("feature_cols", ArrayType(StringType())),
    StructField("intercept", DoubleType()), StructField("coefficients", ArrayType(DoubleType())),
    StructField("registered_at", TimestampType())])

#: One row per tree of a saved ensemble. Nodes name their children by place; a node without a feature is a leaf.
MODEL_TREES_SCHEMA = StructType([
    StructField("tree_id", LongType()), StructField("model_path", StringType()), StructField("tree", IntegerType()),
    StructField("weight", DoubleType()),
    StructField("nodes", ArrayType(StructType([
        StructField("feature", StringType()), StructField("threshold", DoubleType()), StructField("left", IntegerType()),
        StructField("right", IntegerType()), StructField("value", DoubleType())])))])

TABLE_SCHEMAS = {
    "air_readings": READINGS_SCHEMA,
    "locations": LOCATIONS_SCHEMA,
    "payloads": PAYLOADS_SCHEMA,
    "aqi_features": FEATURES_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "forecasts": FORECASTS_SCHEMA,
    "model_catalog": CATALOG_SCHEMA,
    "model_trees": MODEL_TREES_SCHEMA,
}

# Typed readings produced by payload ingest.
PAYLOAD_READINGS_SCHEMA = StructType(
    [StructField("payload_seq", LongType()), StructField("position", IntegerType()),
     StructField("location_id", StringType()), StructField("timestamp", TimestampType())]
    + _fields(POLLUTANTS, DoubleType())
    + [StructField("aqi", LongType())])

PAYLOAD_REJECTS_SCHEMA = StructType([
    StructField("payload_seq", LongType()), StructField("position", IntegerType()),
    StructField("location_id", StringType()), StructField("reason", StringType())])

DAILY_FORECAST_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("location_id", StringType()),
    StructField("date", DateType()), StructField("predicted_aqi", DoubleType()),
    StructField("n_hours", LongType()), StructField("label", StringType())])

HOLDOUT_HOURLY_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("location_id", StringType()),
    StructField("timestamp", TimestampType()), StructField("actual", DoubleType()),
    StructField("predicted", DoubleType())])

HOLDOUT_DAILY_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("location_id", StringType()),
    StructField("date", DateType()), StructField("actual", DoubleType()),
    StructField("predicted", DoubleType()), StructField("abs_error", DoubleType()),
    StructField("n_hours", LongType())])

MANIFEST_SCHEMA = StructType([
    StructField("champion_version", IntegerType()), StructField("best_model_key", StringType()),
    StructField("best_model_name", StringType()), StructField("rmse", DoubleType()),
    StructField("mae", DoubleType()), StructField("r2", DoubleType()),
    StructField("horizon_hours", IntegerType()), StructField("feature_cols", ArrayType(StringType())),
    StructField("n_rows_train", LongType())])

BOOLEAN = BooleanType()
