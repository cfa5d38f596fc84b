"""Market operators: current and daily prices, spikes, merit order and trade signals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from gridflux.functions.grid import MICROS_PER_HOUR, hour_start, utc_day
from gridflux.operators.joins import bounded_broadcast
from gridflux.operators.sequence import with_time_context


def current_prices(prices: DataFrame, as_of: datetime) -> DataFrame:
    """Per node, the latest non-NULL price at or before ``as_of`` (ties: the greatest price)."""
    best = F.max(F.struct("time", "price_per_mwh")).alias("w")
    return (
        prices.where(F.col("price_per_mwh").isNotNull() & (F.col("time") <= F.lit(as_of).cast(TimestampType())))
        .groupBy("node")
        .agg(best)
        .select("node", "w.time", "w.price_per_mwh")
    )


def price_daily_stats(prices: DataFrame) -> DataFrame:
    """Per node and UTC day over non-NULL prices: count, mean, min, max, sample deviation, negatives."""
    p = F.col("price_per_mwh")
    return (
        prices.where(p.isNotNull())
        .groupBy("node", utc_day("time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(p).alias("mean_price"),
            F.min(p).alias("min_price"),
            F.max(p).alias("max_price"),
            F.stddev_samp(p).alias("stddev_price"),
            F.count_if(p < 0).alias("negative_count"),
        )
    )


def price_spikes(prices: DataFrame, factor: float = 3.0, window_hours: int = 24, min_prior: int = 12) -> DataFrame:
    """Rows priced above ``factor`` times the node's mean over the previous ``window_hours``
    (``[t - window, t)``), given at least ``min_prior`` earlier prices and a positive mean.

    The trailing window is evaluated per (node, day) with the previous day's rows
    copied in as context, so no task holds a node's whole history.
    """
    p = prices.where(F.col("price_per_mwh").isNotNull()).select("node", "time", "price_per_mwh")
    ctx = with_time_context(p, "time", window_hours * 60, chunk_minutes=max(window_hours, 24) * 60)
    w = (
        Window.partitionBy("node", "_chunk")
        .orderBy(F.unix_micros("time"))
        .rangeBetween(-window_hours * MICROS_PER_HOUR, -1)
    )
    stats = (
        ctx.withColumn("_n", F.count("price_per_mwh").over(w))
        .withColumn("trailing_mean", F.avg("price_per_mwh").over(w))
        .where(~F.col("_ctx"))
    )
    return stats.where(
        (F.col("_n") >= min_prior)
        & (F.col("trailing_mean") > 0)
        & (F.col("price_per_mwh") > F.lit(factor) * F.col("trailing_mean"))
    ).select("node", "time", "price_per_mwh", "trailing_mean")


def cost_intervals(costs: DataFrame) -> DataFrame:
    """Per station, each cost with the interval ``[effective_from, next effective_from)`` it governs.
    Rows tied on ``effective_from`` resolve to the greatest cost (NULL only if all are NULL)."""
    per_instant = costs.groupBy("station_id", "effective_from").agg(F.max("cost_per_mwh").alias("cost"))
    w = Window.partitionBy("station_id").orderBy("effective_from")
    return per_instant.withColumn("effective_to", F.lead("effective_from").over(w))


def merit_order(demand_hourly: DataFrame, stations: DataFrame, costs: DataFrame) -> DataFrame:
    """Per hour with demand: the cost and id of the cheapest station whose running capacity,
    in (cost, station_id) order, covers the hour's demand; NULL on a shortfall.

    Each station's cost interval is expanded to the demand hours it governs (as of
    the hour start), giving the hour's supply curve; a running capacity sum per hour
    then marks the stations that cover demand and the marginal one is the minimum
    (cost, station_id) among them, found by an aggregate.
    """
    span = demand_hourly.agg(F.min("hour").alias("h0"), F.max("hour").alias("h1")).first()  # one row
    if span is None or span["h0"] is None:
        return demand_hourly.select(
            "hour", "demand_mw", F.lit(None).cast("double").alias("marginal_cost"), F.lit(None).cast("string").alias("marginal_station")
        )
    h0, h1 = F.lit(span["h0"]).cast("timestamp"), F.lit(span["h1"]).cast("timestamp")
    fleet = stations.where(F.col("capacity_mw").isNotNull() & (F.col("capacity_mw") > 0)).select(
        "station_id", "capacity_mw"
    )
    iv = cost_intervals(costs).join(bounded_broadcast(fleet), "station_id")
    # An interval governs hour starts h with effective_from <= h < effective_to.
    first = F.timestamp_micros(F.ceil(F.unix_micros("effective_from") / F.lit(MICROS_PER_HOUR)).cast("long") * MICROS_PER_HOUR)
    to_excl = F.coalesce(F.col("effective_to"), h1 + F.expr("INTERVAL 1 HOUR"))
    last = F.timestamp_micros(F.floor((F.unix_micros(to_excl) - 1) / F.lit(MICROS_PER_HOUR)).cast("long") * MICROS_PER_HOUR)
    spans = iv.select(
        "station_id", "capacity_mw", "cost",
        F.greatest(first, h0).alias("a"), F.least(last, h1).alias("b"),
    ).where(F.col("a") <= F.col("b"))
    curve = spans.select(
        "station_id", "capacity_mw", "cost", F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    ).where(F.col("cost").isNotNull())
    running = Window.partitionBy("hour").orderBy("cost", "station_id").rowsBetween(Window.unboundedPreceding, 0)
    curve = curve.withColumn("_cum", F.sum("capacity_mw").over(running))
    covering = (
        curve.join(demand_hourly.select("hour", "demand_mw"), "hour")
        .where(F.col("_cum") >= F.col("demand_mw"))
        .groupBy("hour")
        .agg(F.min(F.struct("cost", "station_id")).alias("m"))
    )
    return demand_hourly.join(covering, "hour", "left").select(
        "hour",
        "demand_mw",
        F.col("m.cost").alias("marginal_cost"),
        F.col("m.station_id").alias("marginal_station"),
    )


def trade_signals(prices: DataFrame, marginal: DataFrame, margin: float = 5.0) -> DataFrame:
    """Per node and hour: mean price against the hour's marginal cost → sell, buy or hold."""
    hourly = (
        prices.where(F.col("price_per_mwh").isNotNull())
        .groupBy("node", hour_start("time").alias("hour"))
        .agg(F.avg("price_per_mwh").alias("price"))
    )
    joined = hourly.join(marginal.select("hour", F.col("marginal_cost").alias("cost")), "hour", "left")
    signal = (
        F.when(F.col("cost").isNull(), F.lit(None).cast("string"))
        .when(F.col("price") > F.col("cost") + margin, "sell")
        .when(F.col("price") < F.col("cost") - margin, "buy")
        .otherwise("hold")
    )
    return joined.select("node", "hour", "price", "cost", signal.alias("signal"))
