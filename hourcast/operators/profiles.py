"""Column and distribution profiles of readings.

Every statistic is an aggregate with a partial (map-side) phase: counts, moments and extremes merge
exactly. Exact quartiles rank the distinct values of each column across range partitions, so no task
holds all values of a column; approximate percentiles merge bounded quantile sketches in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.expressions import nan_to_null
from hourcast.schemas import POLLUTANTS
from hourcast.session import checkpoint_root

PROFILE_COLS = POLLUTANTS + ["aqi"]
QUARTILES = [0.25, 0.5, 0.75]


def _profile(readings: DataFrame, quantiles=None) -> DataFrame:
    aggs = []
    for c in PROFILE_COLS:
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__std"), F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
        if quantiles is not None:
            aggs.append(quantiles(v).alias(f"{c}__q"))
    wide = readings.agg(*aggs)
    dtypes = {c: ("bigint" if c == "aqi" else "double") for c in PROFILE_COLS}

    def quartile(c, i):
        return F.col(f"{c}__q")[i] if quantiles is not None else F.lit(None).cast("double")

    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"), F.lit(dtypes[c]).alias("dtype"),
                     F.col(f"{c}__n").alias("non_null"), F.col(f"{c}__mean").alias("mean"),
                     F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"),
                     quartile(c, 0).alias("p25"), quartile(c, 1).alias("p50"),
                     quartile(c, 2).alias("p75"), F.col(f"{c}__max").alias("max"))
            for i, c in enumerate(PROFILE_COLS)]
    return wide.select(F.inline(F.array(*rows)))


def exact_column_quantiles(readings: DataFrame, columns, quantiles) -> DataFrame:
    """Exact quantiles of each of ``columns``, interpolated linearly at position q(n - 1).

    NULL and NaN are skipped. Distinct values are counted per column with a partial aggregate, so a
    value repeated in a third of all rows is combined before the shuffle. The counts are
    range-partitioned by (column, value) and checkpointed, which fixes each row's partition number
    across retries. A value's cumulative count is its column's total in earlier partitions (one row
    per partition and column) plus a running sum inside its own range partition. The values at ranks
    floor(q(n - 1)) and ceil(q(n - 1)) are picked by a broadcast join with the target ranks, one row
    per column and quantile. Returns ``column`` and ``quantiles``, an array aligned with ``quantiles``.
    """
    spark = readings.sparkSession
    checkpoint_root(spark)
    long = readings.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), nan_to_null(F.col(c).cast("double")).alias("v")) for c in columns])))
    counts = long.where(F.col("v").isNotNull()).groupBy("column", "v").agg(F.count(F.lit(1)).alias("cnt"))
    ranged = counts.repartitionByRange("column", "v").withColumn("part", F.spark_partition_id()).checkpoint()

    per_part = ranged.groupBy("column", "part").agg(F.sum("cnt").alias("part_cnt"))
    earlier = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("column", "part", F.coalesce(F.sum("part_cnt").over(earlier), F.lit(0)).alias("offset"))
    running = Window.partitionBy("column", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranks = (ranged.join(offsets, ["column", "part"])
             .withColumn("rank_end", F.col("offset") + F.sum("cnt").over(running))
             .withColumn("rank_start", F.col("rank_end") - F.col("cnt")))

    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    targets = (per_part.groupBy("column").agg(F.sum("part_cnt").alias("n"))
               .select("column", F.posexplode(qs).alias("qi", "q"),
                       (F.col("q") * (F.col("n") - 1)).alias("pos"))
               .withColumn("k_lo", F.floor("pos")).withColumn("k_hi", F.ceil("pos")))

    def holds(k):
        return (F.col("rank_start") <= F.col(k)) & (F.col(k) < F.col("rank_end"))

    # One row per column and quantile: a size bound set by the caller's column list.
    picked = (ranks.join(F.broadcast(targets), "column")
              .where(holds("k_lo") | holds("k_hi"))
              .groupBy("column", "qi", "pos", "k_lo")
              .agg(F.max(F.when(holds("k_lo"), F.col("v"))).alias("lo"),
                   F.max(F.when(holds("k_hi"), F.col("v"))).alias("hi"))
              .withColumn("value", F.col("lo") + (F.col("pos") - F.col("k_lo")) * (F.col("hi") - F.col("lo"))))
    return (picked.groupBy("column")
            .agg(F.array_sort(F.collect_list(F.struct("qi", "value"))).alias("s"))
            .select("column", F.col("s.value").alias("quantiles")))


def column_profile(readings: DataFrame) -> DataFrame:
    """Per measure column: non-NULL, non-NaN count, mean, sample std, min, exact quartiles, max.

    Quartiles interpolate linearly at position q(n - 1), as pandas ``describe`` does.
    """
    moments = _profile(readings).drop("p25", "p50", "p75")
    quartiles = exact_column_quantiles(readings, PROFILE_COLS, QUARTILES)
    return (moments.join(F.broadcast(quartiles), "column", "left")
            .select("position", "column", "dtype", "non_null", "mean", "std", "min",
                    F.col("quantiles")[0].alias("p25"), F.col("quantiles")[1].alias("p50"),
                    F.col("quantiles")[2].alias("p75"), "max")
            .orderBy("position"))


def column_profile_approx(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """The column profile with sketch-based quartiles (rank error at most n / accuracy)."""
    out = _profile(readings, lambda v: F.percentile_approx(v, QUARTILES, accuracy))
    return out.drop("dtype")


def pollutant_quantiles_approx(clean: DataFrame, pollutants=("pm2_5", "pm10"),
                               accuracy: int = 100000) -> DataFrame:
    """Approximate median, 90th and 99th percentile per location and pollutant over clean rows."""
    long = clean.select("location_id", F.inline(F.array(*[
        F.struct(F.lit(p).alias("pollutant"), F.col(p).cast("double").alias("value")) for p in pollutants])))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (long.where(F.col("value").isNotNull())
            .groupBy("location_id", "pollutant")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("location_id", "pollutant", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def arrival_lag_quantiles(readings: DataFrame, late_after_seconds: int = 86400,
                          accuracy: int = 10000) -> DataFrame:
    """Per location: how late readings arrive, with exact counts and maximum and sketch percentiles."""
    lag = F.floor((F.unix_micros("received_at") - F.unix_micros("timestamp")) / F.lit(1_000_000)).cast("long")
    lags = readings.select("location_id", lag.alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (lags.groupBy("location_id")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("lag") > late_after_seconds).alias("n_late"),
                 F.max("lag").alias("max_lag"), q.alias("q"))
            .select("location_id", "n", "n_late", "max_lag", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")))


# Reference result in DuckDB SQL (exact profile only; approximate ones are checked by rank bounds).

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT {i + 1} AS position, '{c}' AS "column", '{'bigint' if c == 'aqi' else 'double'}' AS dtype,
  count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS v FROM air_readings) t"""
    for i, c in enumerate(PROFILE_COLS))

