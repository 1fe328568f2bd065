"""hourcast: time-series feature engineering and forecasting for hourly sensor readings on Spark.

Air quality is the worked domain: landed readings and API payloads become typed, deduplicated
series; per-location calendar, lag and rolling features feed a keyed feature table kept current in
batch or with Structured Streaming; ridge, random-forest and gradient-boosted models are backtested on
time-ordered folds; a champion is registered and rolled forward into recursive forecasts; reports
summarise readings, predictions and forecasts.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so Catalyst
plans, prunes and pushes down the work. Jobs that write take explicit paths.
"""

__version__ = "0.1.0"
