"""Choosing a forecasting method per series and horizon by its past errors, and releasing its forecast."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.functions.grid import is_number
from gridflux.models import forecast as fc

METHODS = ("last_week", "latest", "seasonal")
WEEK = timedelta(days=7)


def _last_known(at_time: DataFrame, origins: Sequence[datetime]) -> DataFrame:
    """Per key and origin the mean at the greatest time before the origin: key, origin, latest.

    Every row goes to the first origin after it only; what an earlier origin knew is then carried on, so
    the rows are not multiplied by the origins.
    """
    ordered = F.array(*[F.lit(origin).cast("timestamp") for origin in sorted(origins)])
    first = F.element_at(F.filter(ordered, lambda origin: origin > F.col("target_time")), 1)
    newest = F.max(F.struct("target_time", "actual"))
    first = F.when(F.col("target_time") < F.lit(max(origins)), first)
    known = at_time.withColumn("first", first).where("first is not null").groupBy("key", "first").agg(newest.alias("w"))
    later = F.filter(ordered, lambda origin: origin >= F.col("first"))
    return known.select("key", F.explode(later).alias("origin"), "w").groupBy("key", "origin").agg(
        F.max("w")["actual"].alias("latest")
    )


def all_forecasts(
    spark: SparkSession, series: DataFrame, key: str, value: str, origins: Sequence[datetime],
    horizons: dict[str, timedelta] = fc.HORIZONS,
) -> DataFrame:
    """What each method says at every origin: key, origin, horizon, target_time, actual and one column per method.

    ``seasonal`` is the trend model refitted at the origin, ``latest`` the newest value before it, and
    ``last_week`` the value a whole number of weeks before the target that the origin already knew.
    """
    series = series.where(is_number(value))
    at_time = series.groupBy(F.col(key).alias("key"), F.col("time").alias("target_time")).agg(F.avg(value).alias("actual"))
    lines, slots = fc.fit_seasonal(fc.hourly_partials(series, key, value), fc.origins_frame(spark, origins))
    seasonal = fc.forecast(lines, slots, horizons).withColumnRenamed("forecast", "seasonal")
    listed = F.array(
        *[
            F.struct(F.lit(name).alias("horizon"), F.lit(horizon).alias("ahead"), F.lit((horizon // WEEK + 1) * WEEK).alias("back"))
            for name, horizon in horizons.items()
        ]
    )
    targets = _last_known(at_time, origins).select("*", F.inline(listed)).select(
        "key", "origin", "horizon", "latest", (F.col("origin") + F.col("ahead")).alias("target_time"),
        (F.col("origin") + F.col("ahead") - F.col("back")).alias("before"),
    )
    earlier = at_time.select("key", F.col("target_time").alias("before"), F.col("actual").alias("last_week"))
    return (
        targets.join(earlier, ["key", "before"], "left")
        .join(seasonal.drop("target_time"), ["key", "origin", "horizon"], "left")
        .join(at_time, ["key", "target_time"], "left")
        .select("key", "origin", "horizon", "target_time", "actual", *METHODS)
    )


def method_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of every method on the targets that all of them forecast: key, horizon, method, n, mae."""
    paired = forecasts.dropna(subset=["actual", *METHODS])
    errors = [F.avg(F.abs(F.col(name) - F.col("actual"))).alias(name) for name in METHODS]
    wide = paired.groupBy("key", "horizon").agg(F.count("*").alias("n"), *errors)
    return wide.unpivot(["key", "horizon", "n"], list(METHODS), "method", "mae")


def released(forecasts: DataFrame, errors: DataFrame) -> DataFrame:
    """The forecast of the method with the least error (ties: first by name): key, horizon, method, n, mae, ..."""
    best = errors.groupBy("key", "horizon").agg(F.min(F.struct("mae", "method", "n")).alias("best"))
    said = F.element_at(F.create_map(*[part for name in METHODS for part in (F.lit(name), F.col(name))]), F.col("best.method"))
    return best.join(forecasts, ["key", "horizon"]).select(
        "key", "horizon", "best.method", "best.n", "best.mae", "target_time", said.alias("forecast")
    )
