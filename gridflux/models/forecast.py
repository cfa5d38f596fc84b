"""Seasonal trend forecasts (demand per region, price per node) and their rolling-origin backtest.

Model: per key, an ordinary least-squares line of the value on ``x`` (hours
since ``EPOCH``) plus a seasonal term, the mean residual of the training rows
in the same (UTC weekday, UTC hour) slot (0 for an unseen slot).

Everything is computed from additive sufficient statistics (n, Σx, Σy, Σxy,
Σx²) per key and UTC hour. Fitting for any origin sums the hourly partials
before it, so a backtest over many origins expands only the small hourly
partial table, never the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from gridflux.functions.grid import MICROS_PER_HOUR, hour_start

EPOCH = datetime(2024, 1, 1, tzinfo=timezone.utc)
HORIZONS = {"15m": timedelta(minutes=15), "1h": timedelta(hours=1), "24h": timedelta(hours=24), "7d": timedelta(days=7)}


def hours_since_epoch(ts: str | Column) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    epoch = int(EPOCH.timestamp() * 1_000_000)
    return (F.unix_micros(t) - F.lit(epoch)).cast("double") / float(MICROS_PER_HOUR)


def slot(ts: str | Column) -> list[Column]:
    t = F.col(ts) if isinstance(ts, str) else ts
    return [F.dayofweek(t).alias("dow"), F.hour(t).alias("hod")]


def hourly_partials(series: DataFrame, key: str, value: str) -> DataFrame:
    """Per key and UTC hour: count, sums of x, y, xy, x² and the x range of non-NULL values."""
    x = hours_since_epoch("time")
    y = F.col(value)
    return (
        series.where(y.isNotNull())
        .groupBy(F.col(key).alias("key"), hour_start("time").alias("h"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(x).alias("sx"),
            F.sum(y).alias("sy"),
            F.sum(x * y).alias("sxy"),
            F.sum(x * x).alias("sxx"),
            F.min(x).alias("x_min"),
            F.max(x).alias("x_max"),
        )
    )


def origins_frame(spark: SparkSession, origins: Sequence[datetime]) -> DataFrame:
    schema = StructType([StructField("origin", TimestampType())])
    return spark.createDataFrame([(o,) for o in origins], schema)


def fit_seasonal(partials: DataFrame, origins: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines per (key, origin) and seasonal terms per (key, origin, dow, hod) from hourly partials
    strictly before each origin. Origins must fall on UTC hour starts."""
    # Origins are a short list given by the caller; each partial joins the origins after it.
    before = partials.join(F.broadcast(origins), F.col("h") < F.col("origin"))
    sums = before.groupBy("key", "origin").agg(
        F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"),
        F.sum("sxy").alias("sxy"), F.sum("sxx").alias("sxx"),
        F.min("x_min").alias("x_min"), F.max("x_max").alias("x_max"),
    )
    n, sx, sy, sxy, sxx = (F.col(c) for c in ("n", "sx", "sy", "sxy", "sxx"))
    mx, my = sx / n, sy / n
    slope = (sxy - n * mx * my) / (sxx - n * mx * mx)
    lines = (
        sums.where(F.col("x_min") < F.col("x_max"))
        .withColumn("b", slope)
        .withColumn("a", my - F.col("b") * mx)
        .select("key", "origin", "a", "b")
    )
    slots = (
        before.select("key", "origin", *slot("h"), "n", "sx", "sy")
        .groupBy("key", "origin", "dow", "hod")
        .agg(F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"))
        .join(lines, ["key", "origin"])
        .select("key", "origin", "dow", "hod", ((F.col("sy") - F.col("a") * F.col("n") - F.col("b") * F.col("sx")) / F.col("n")).alias("season"))
    )
    return lines, slots


def forecast(lines: DataFrame, slots: DataFrame, horizons: dict[str, timedelta]) -> DataFrame:
    """Forecast per (key, origin, horizon) at ``origin + horizon``: line plus the slot's term.
    The horizons are a short fixed list, expanded inline on each fitted line."""
    listed = F.array(
        *[F.struct(F.lit(k).alias("horizon"), F.lit(int(v.total_seconds() // 60)).alias("minutes")) for k, v in horizons.items()]
    )
    targets = lines.withColumn("_h", F.explode(listed)).select("*", "_h.horizon", "_h.minutes").drop("_h").withColumn(
        "target_time", F.col("origin") + F.make_dt_interval(mins=F.col("minutes"))
    )
    targets = targets.select("*", *slot("target_time"))
    joined = targets.join(slots, ["key", "origin", "dow", "hod"], "left")
    value = F.col("a") + F.col("b") * hours_since_epoch("target_time") + F.coalesce(F.col("season"), F.lit(0.0))
    return joined.select("key", "origin", "horizon", "target_time", value.alias("forecast"))


def seasonal_forecast(
    spark: SparkSession, series: DataFrame, key: str, value: str, origin: datetime, horizons: dict[str, timedelta] = HORIZONS
) -> DataFrame:
    """Per key and horizon: the seasonal trend forecast from rows before ``origin``."""
    lines, slots = fit_seasonal(hourly_partials(series, key, value), origins_frame(spark, [origin]))
    return forecast(lines, slots, horizons)


def backtest(
    spark: SparkSession,
    series: DataFrame,
    key: str,
    value: str,
    origins: Sequence[datetime],
    horizons: dict[str, timedelta] = HORIZONS,
) -> DataFrame:
    """Rolling-origin backtest: refit at every origin, score against the mean value at exactly the
    target time; per key and horizon the number of scored targets, MAE and MAPE."""
    lines, slots = fit_seasonal(hourly_partials(series, key, value), origins_frame(spark, origins))
    preds = forecast(lines, slots, horizons)
    actuals = (
        series.where(F.col(value).isNotNull())
        .groupBy(F.col(key).alias("key"), F.col("time").alias("target_time"))
        .agg(F.avg(value).alias("actual"))
    )
    scored = preds.join(actuals, ["key", "target_time"]).withColumn("err", F.abs(F.col("forecast") - F.col("actual")))
    pct = F.when(F.col("actual") != 0, F.col("err") / F.abs(F.col("actual")))
    return (
        scored.groupBy("key", "horizon")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("err").alias("mae"), (100 * F.avg(pct)).alias("mape"))
        .where(F.col("n") > 0)
    )
