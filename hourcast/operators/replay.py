"""Replay the forecast service over past days: what it would have forecast with what it knew then.

Each reading gets the range of origins, the instants at which forecasts are made, for which it was the known
value of its hour. One pass over the readings finds these ranges for all origins, so no origin rescans the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.operators.cleaning import basic_cleaning, latest_per_key, nan_as_null, valid_reading
from hourcast.operators.features import add_features
from hourcast.operators.increment import CONTEXT_ROWS, last_rows
from hourcast.operators.saved_trees import load_models, roll_rows
from hourcast.schemas import KEY, POLLUTANTS

DAY = dt.timedelta(days=1)
MEASURES = [*POLLUTANTS, "aqi"]


def known_versions(readings: DataFrame, first: dt.datetime, n_origins: int, every: dt.timedelta = DAY) -> DataFrame:
    """Each hour's values with the origins, from ``since`` to before ``until``, at which they were its latest known ones.

    Origins are numbered from 0. Readings received after the last one are left out; a reading that arrives after
    one with a higher ``ingest_seq`` never becomes known. NaN becomes NULL.
    """
    late = F.unix_micros("received_at") - F.unix_micros(F.lit(first))
    since = F.greatest(F.lit(0), F.ceil(late / F.lit(every // dt.timedelta(microseconds=1)))).cast("int")
    arrived = readings.select(*KEY, *MEASURES, "ingest_seq", since.alias("since")).where(F.col("since") < n_origins)
    per_origin = latest_per_key(arrived, [*KEY, "since"])  # combines repeats before the shuffle
    in_order = Window.partitionBy(*KEY).orderBy("since")
    before = F.max("ingest_seq").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    newer = per_origin.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("ingest_seq") > F.col("_before")))
    until = F.coalesce(F.lead("since").over(in_order), F.lit(n_origins))
    return nan_as_null(newer.withColumn("until", until)).select(*KEY, *MEASURES, "since", "until")


def _reachable(versions: DataFrame, n_origins: int) -> DataFrame:
    """The versions that some origin's start row or its features can use.

    The last 25 valid hours known unchanged at every origin bound how far back any origin looks, so that what
    is left of a location depends on the time replayed and not on the length of its history.
    """
    steady = versions.where((F.col("since") == 0) & (F.col("until") == n_origins) & valid_reading()).select(*KEY)
    bounds = (last_rows(steady, CONTEXT_ROWS + 1).groupBy("location_id")
              .agg(F.min("timestamp").alias("_from"), F.count("*").alias("_n")).where(F.col("_n") == CONTEXT_ROWS + 1))
    return (versions.join(bounds, "location_id", "left")
            .where(F.col("_from").isNull() | (F.col("timestamp") >= F.col("_from"))).drop("_from", "_n"))


def start_rows_by_origin(versions: DataFrame, n_origins: int) -> DataFrame:
    """For each origin and location, the feature row of the latest valid hour known by then.

    A task finds, for one location, the 25 known hours that end in each origin's start row; Spark then builds
    their features as for any other series.
    """
    reachable = _reachable(versions, n_origins).withColumn("_valid", valid_reading())
    columns = [*KEY, *MEASURES]

    def series(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("timestamp", ignore_index=True)
        since, until, valid = (rows[c].to_numpy() for c in ("since", "until", "_valid"))
        picked, origins = [], []
        for origin in range(n_origins):
            known = np.flatnonzero((since <= origin) & (origin < until))
            ends = np.flatnonzero(valid[known])
            if len(ends):
                last = known[max(0, ends[-1] - CONTEXT_ROWS):ends[-1] + 1]
                picked.append(last)
                origins.append(np.full(len(last), origin))
        if not picked:
            return rows.iloc[:0][columns].assign(origin=pd.Series(dtype="int32"))
        return rows.iloc[np.concatenate(picked)][columns].assign(origin=np.concatenate(origins))

    types = dict(versions.dtypes)
    recent = reachable.groupBy("location_id").applyInPandas(series, ", ".join(f"{c} {types[c]}" for c in columns) + ", origin int")
    newest = Window.partitionBy("location_id", "origin").orderBy(F.desc("timestamp"))
    return (add_features(recent, ["location_id", "origin"]).withColumn("_nth", F.row_number().over(newest))
            .where(F.col("_nth") == 1).drop("_nth"))


def champions_in_force(catalog: DataFrame, champion: str, origins: list[dt.datetime]) -> list:
    """For each origin, the catalog row of the champion registered last by then (ties: the higher version), or None."""
    versions = (catalog.where(F.col("name") == champion).dropDuplicates(["version"])
                .withColumn("at", F.unix_micros("registered_at")).orderBy("at", "version").collect())
    micros = [int(o.timestamp()) * 1_000_000 + o.microsecond for o in origins]
    newest = np.searchsorted([v["at"] for v in versions], micros, side="right") - 1
    return [versions[i] if i >= 0 else None for i in newest]


def replay_forecasts(readings: DataFrame, catalog: DataFrame, trees: DataFrame, champion: str, first: dt.datetime,
                     n_origins: int, steps: int = 72, every: dt.timedelta = DAY) -> DataFrame:
    """The forecasts that the service would have made at each origin, with the champion and the readings of that time.

    Returns ``origin``, ``champion_version``, ``location_id``, ``step``, ``timestamp``, ``predicted_aqi`` and
    ``start_aqi``. Start rows that lack a feature of the champion get no forecast, nor do origins without a
    champion that holds a model. Readings received after an origin never change its forecasts. ``first`` carries
    its time zone.
    """
    in_force = champions_in_force(catalog, champion, [first + i * every for i in range(n_origins)])
    versions = {v["version"]: v for v in in_force if v}
    models = load_models(list(versions.values()), trees)  # bounded by ``load_ensembles``
    usable = {n: models[v["model_path"]] for n, v in versions.items() if v["model_path"] in models}
    at_origin = [v["version"] if v and v["version"] in usable else None for v in in_force]
    inputs = sorted({f for model in usable.values() for f in model.features})
    shared = readings.sparkSession.sparkContext.broadcast(usable)

    start = start_rows_by_origin(known_versions(readings, first, n_origins, every), n_origins)
    version = F.get(F.array(*(F.lit(v).cast("int") for v in at_origin)), F.col("origin"))
    ready = (start.withColumn("champion_version", version).where("champion_version is not null")
             .select("origin", "champion_version", *KEY, F.col("aqi").cast("double").alias("start_aqi"),
                     *(F.col(f).cast("double").alias(f"_in_{f}") for f in inputs)))
    kept = ["origin", "champion_version", *KEY, "start_aqi"]

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, part in batch.groupby("champion_version"):
                model = shared.value[number]
                columns = [f"_in_{f}" for f in model.features]
                part = part.dropna(subset=columns)
                yield part[kept].assign(path=list(roll_rows(model, part[columns].to_numpy(float), steps)))

    types = dict(ready.dtypes)
    rolled = ready.mapInPandas(forecast, ", ".join(f"{c} {types[c]}" for c in kept) + ", path array<double>")
    return (rolled.select("origin", "champion_version", *KEY, "start_aqi", F.posexplode("path").alias("_i", "predicted_aqi"))
            .select("origin", "champion_version", "location_id", (F.col("_i") + 1).cast("int").alias("step"),
                    (F.col("timestamp") + F.make_interval(hours=F.col("_i") + 1)).alias("timestamp"), "predicted_aqi", "start_aqi"))


def replay_accuracy(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """How far replayed forecasts were from the AQI observed later, for each champion version and step.

    ``persistence_rmse`` is the error of forecasting that nothing changes from the start row on.
    """
    observed = basic_cleaning(readings).select(*KEY, F.col("aqi").cast("double").alias("_observed"))
    error, unchanged = F.col("predicted_aqi") - F.col("_observed"), F.col("start_aqi") - F.col("_observed")
    return (forecasts.join(observed, KEY).groupBy("champion_version", "step")
            .agg(F.count("*").alias("n_matched"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
                 F.avg(error).alias("bias"), F.sqrt(F.avg(unchanged * unchanged)).alias("persistence_rmse")))
