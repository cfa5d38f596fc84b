"""Generation, demand and emissions operators.

Power samples do not add over time, so every energy figure first averages a
station's (or region's) samples within an hour and only then sums across
stations: a two-level aggregation whose first level combines map-side.
"""

from __future__ import annotations

from collections.abc import Sequence
from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from gridflux.functions.grid import (
    hour_start,
    hours_between,
    is_number,
    minutes_between,
    normalized_type,
    safe_ratio,
    utc_day,
)
from gridflux.operators.joins import bounded_broadcast
from gridflux.operators.sequence import asof_join, day_chunk, previous_row

GENERATION_COLUMNS = ["time", "station_id", "generation_mw", "capacity_factor", "fuel_type", "emissions_tons"]
RENEWABLE_FUELS = ("hydro", "wind", "solar")


def station_hourly_mean(generation: DataFrame, *extra_keys: str) -> DataFrame:
    """Per UTC hour and station (and extra keys): mean non-NULL output, sample count, emissions sum."""
    return generation.groupBy(hour_start("time").alias("hour"), "station_id", *extra_keys).agg(
        F.avg("generation_mw").alias("mean_mw"),
        F.count("generation_mw").alias("samples"),
        F.sum("emissions_tons").alias("tons"),
    )


def hourly_generation(generation: DataFrame) -> DataFrame:
    """Per UTC hour: sum over stations of each station's mean output (NULL when no station has one)."""
    return station_hourly_mean(generation).groupBy("hour").agg(F.sum("mean_mw").alias("generation_mw"))


def hourly_demand(demand: DataFrame) -> DataFrame:
    """Per UTC hour: sum over regions of each region's mean non-NULL demand."""
    regional = demand.groupBy(hour_start("time").alias("hour"), "region").agg(F.avg("demand_mw").alias("mean_mw"))
    return regional.groupBy("hour").agg(F.sum("mean_mw").alias("demand_mw"))


def generation_mix(generation: DataFrame) -> DataFrame:
    """MW per hour and fuel (sum of station means) and its share of the hour's total."""
    per_fuel = (
        station_hourly_mean(generation, "fuel_type")
        .where(F.col("mean_mw").isNotNull())
        .groupBy("hour", "fuel_type")
        .agg(F.sum("mean_mw").alias("mw"))
    )
    total = F.sum("mw").over(Window.partitionBy("hour"))
    return per_fuel.withColumn("share", safe_ratio(F.col("mw"), total))


def carbon_intensity(generation: DataFrame) -> DataFrame:
    """Per hour: reported tons, MWh (station means × 1 h, summed) and tons per MWh."""
    return (
        station_hourly_mean(generation)
        .groupBy("hour")
        .agg(F.sum("tons").alias("tons"), F.sum("mean_mw").alias("mwh"))
        .withColumn("intensity", safe_ratio("tons", "mwh"))
    )


def capacity_factor_stats(generation: DataFrame) -> DataFrame:
    """Per fuel type: rows, mean/min/max factor and samples outside the expected band
    (0.70–0.95 for hydro, 0.20–0.45 otherwise, inclusive)."""
    hydro = F.col("fuel_type") == "hydro"
    lo = F.when(hydro, F.lit(0.70)).otherwise(F.lit(0.20))
    hi = F.when(hydro, F.lit(0.95)).otherwise(F.lit(0.45))
    cf = F.col("capacity_factor")
    outside = cf.isNotNull() & ((cf < lo) | (cf > hi))
    return generation.groupBy("fuel_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(cf).alias("mean_factor"),
        F.min(cf).alias("min_factor"),
        F.max(cf).alias("max_factor"),
        F.count_if(outside).alias("outside_band"),
    )


def capacity_breaches(generation: DataFrame, stations: DataFrame, margin: float = 1.2) -> DataFrame:
    """Registered stations whose output exceeded capacity × margin: count and worst case."""
    dim = bounded_broadcast(stations.where(F.col("capacity_mw").isNotNull()).select("station_id", "capacity_mw"))
    joined = generation.where(F.col("generation_mw").isNotNull()).join(dim, "station_id")
    return (
        joined.where(F.col("generation_mw") > F.col("capacity_mw") * F.lit(margin))
        .groupBy("station_id")
        .agg(
            F.first("capacity_mw").alias("capacity_mw"),
            F.count(F.lit(1)).alias("breach_count"),
            F.max("generation_mw").alias("max_generation_mw"),
        )
    )


def daily_station_energy(generation: DataFrame) -> DataFrame:
    """Per station and UTC day: samples with output, and MWh from hourly mean output."""
    hourly = station_hourly_mean(generation)
    return (
        hourly.groupBy("station_id", utc_day("hour").alias("day"))
        .agg(F.sum("samples").alias("samples"), F.sum("mean_mw").alias("mwh"))
        .where(F.col("samples") > 0)
    )


def renewable_share(generation: DataFrame) -> DataFrame:
    """Per UTC day: renewable MWh (hydro, wind, solar), total MWh and the renewable share."""
    hourly = station_hourly_mean(generation, "fuel_type").where(F.col("mean_mw").isNotNull())
    renewable = F.col("fuel_type").isin(*RENEWABLE_FUELS)
    return (
        hourly.groupBy(utc_day("hour").alias("day"))
        .agg(
            F.sum(F.when(renewable, F.col("mean_mw")).otherwise(F.lit(0.0))).alias("renewable_mwh"),
            F.sum("mean_mw").alias("total_mwh"),
        )
        .withColumn("share", safe_ratio("renewable_mwh", "total_mwh"))
    )


def top_emitting_stations(generation: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` stations with the largest summed emissions (ties by station id).

    ``orderBy().limit(k)`` plans a per-partition top-k followed by a merge of
    ``k`` rows per partition; only the final ``k`` rows are numbered.
    """
    totals = (
        generation.where(F.col("emissions_tons").isNotNull())
        .groupBy("station_id")
        .agg(F.sum("emissions_tons").alias("tons"))
    )
    top = totals.orderBy(F.col("tons").desc(), F.col("station_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("tons").desc(), F.col("station_id").asc()))
    return top.select(rank.cast(IntegerType()).alias("rank"), "station_id", "tons")


def ramp_rate_extremes(generation: DataFrame) -> DataFrame:
    """Per station: the fastest rise and fall of output per minute between consecutive samples."""
    samples = (
        generation.where(F.col("generation_mw").isNotNull())
        .dropDuplicates(GENERATION_COLUMNS)
        .select("station_id", "time", "generation_mw")
        .withColumn("_chunk", day_chunk("time"))
    )
    pairs = previous_row(samples, ["station_id"], ["time", "generation_mw"], "_chunk", ["time", "generation_mw"])
    pairs = pairs.where(F.col("prev").isNotNull() & (F.col("prev.time") != F.col("time"))).withColumn(
        "ramp", (F.col("generation_mw") - F.col("prev.generation_mw")) / minutes_between("time", "prev.time")
    )
    micros = F.unix_micros("time")
    up = F.max(F.struct(F.col("ramp"), (-micros).alias("t"), F.col("time"))).alias("up")
    down = F.min(F.struct(F.col("ramp"), micros.alias("t"), F.col("time"))).alias("down")
    return pairs.groupBy("station_id").agg(up, down).select(
        "station_id",
        F.col("up.ramp").alias("max_up"),
        F.col("up.time").alias("max_up_time"),
        F.col("down.ramp").alias("max_down"),
        F.col("down.time").alias("max_down_time"),
    )


def emissions_backfill(generation: DataFrame, factors: DataFrame) -> DataFrame:
    """Fill missing emissions as max(output, 0) × hours since the station's previous distinct
    sample × the fuel's tons per MWh; ``estimated`` says which rows were filled."""
    times = generation.select("station_id", "time").distinct().withColumn("_chunk", day_chunk("time"))
    prev = previous_row(times, ["station_id"], ["time"], "_chunk", ["time"]).select(
        "station_id", "time", F.col("prev.time").alias("_prev_time")
    )
    dim = bounded_broadcast(factors.select("fuel_type", "tons_per_mwh"))
    rows = generation.join(prev, ["station_id", "time"], "left").join(dim, "fuel_type", "left")
    # greatest() skips NULL, but missing output has no estimate
    output = F.when(F.col("generation_mw").isNotNull(), F.greatest(F.col("generation_mw"), F.lit(0.0)))
    estimate = output * hours_between("time", "_prev_time") * F.col("tons_per_mwh")
    given = F.col("emissions_tons").isNotNull()
    return rows.select(
        "time",
        "station_id",
        "generation_mw",
        "capacity_factor",
        "fuel_type",
        F.when(given, F.col("emissions_tons")).otherwise(estimate).alias("emissions_tons"),
        F.when(given, F.lit(False)).when(estimate.isNotNull(), F.lit(True)).alias("estimated"),
    )


def demand_vs_generation(demand: DataFrame, generation: DataFrame) -> DataFrame:
    """Per UTC hour: total demand, total generation and the surplus (generation − demand)."""
    joined = hourly_demand(demand).join(hourly_generation(generation), "hour", "full_outer")
    return (
        joined.where(F.col("demand_mw").isNotNull() | F.col("generation_mw").isNotNull())
        .withColumn("surplus_mw", F.col("generation_mw") - F.col("demand_mw"))
        .select("hour", "demand_mw", "generation_mw", "surplus_mw")
    )


def demand_profile(demand: DataFrame, tz: str | Column = "UTC", keys: Sequence[str] = ("region",)) -> DataFrame:
    """Per region and hour of day in ``tz`` (UTC by default): mean, peak and load factor (mean ÷ peak).

    ``tz`` may be a column, so that every row is taken in its own zone."""
    local = F.col("time") if isinstance(tz, str) and tz == "UTC" else F.from_utc_timestamp(F.col("time"), tz)
    return (
        demand.where(F.col("demand_mw").isNotNull())
        .groupBy(*keys, F.hour(local).alias("hour_of_day"))
        .agg(F.avg("demand_mw").alias("mean_mw"), F.max("demand_mw").alias("peak_mw"))
        .withColumn("load_factor", F.when(F.col("peak_mw") > 0, F.col("mean_mw") / F.col("peak_mw")))
    )


def _zone_names(spark: SparkSession) -> list[str]:
    """IANA time zone names that Spark's own clock knows as well."""
    jvm = spark.sparkContext._jvm
    known = set(jvm.java.lang.String.join(",", jvm.java.time.ZoneId.getAvailableZoneIds()).split(","))
    aliases = {"EST", "GMT+0", "GMT-0", "HST", "MST"}  # valid, although Java does not list them
    return sorted(available_timezones() & (known | aliases))


def demand_profile_local(demand: DataFrame, zones: DataFrame) -> DataFrame:
    """``demand_profile`` on each region's local clock, daylight saving included.

    ``zones`` gives a region's time_zone. Regions without one, or with a name that is not exactly an IANA
    time zone, are taken in UTC."""
    names = _zone_names(demand.sparkSession)
    named = zones.select("region", F.when(F.col("time_zone").isin(names), F.col("time_zone")).alias("time_zone"))
    zoned = demand.join(bounded_broadcast(named), "region", "left").fillna("UTC", ["time_zone"])
    return demand_profile(zoned, F.col("time_zone"), ["region", "time_zone"])


def wind_output_by_speed(
    generation: DataFrame, stations: DataFrame, observations: DataFrame, width_kph: int = 10, tolerance_minutes: int = 360
) -> DataFrame:
    """Output share of every wind station per band of wind speed, next to the mean of all other stations.

    The others' mean is the band's totals less the station's own, so stations are never paired."""
    wind = stations.where(
        (normalized_type("station_type") == "wind") & (F.col("capacity_mw") > 0) & F.col("region").isNotNull()
    ).select("station_id", "region", "capacity_mw")
    samples = (
        generation.where(is_number("generation_mw")).join(bounded_broadcast(wind), "station_id")
        .select("station_id", "region", "time", (F.col("generation_mw") / F.col("capacity_mw")).alias("share"))
    )
    newest = F.max(F.struct("payload_id", "wind_kph"))["wind_kph"]
    winds = observations.groupBy("region", "time").agg(newest.alias("wind_kph"))
    met = asof_join(samples, winds, "region", "time", "time", ["wind_kph"], tolerance_minutes).where(is_number("wind_kph"))
    band = (F.floor(F.col("wind_kph") / width_kph) * width_kph).cast("double").alias("band_kph")
    own = met.groupBy("station_id", band).agg(F.count("*").alias("samples"), F.sum("share").alias("total"))
    every = own.groupBy("band_kph").agg(F.sum("samples").alias("all_samples"), F.sum("total").alias("all_total"))
    others = F.col("all_samples") - F.col("samples")
    return own.join(bounded_broadcast(every), "band_kph").select(
        "station_id", "band_kph", "samples", (F.col("total") / F.col("samples")).alias("station_share"),
        F.when(others > 0, F.try_divide(F.col("all_total") - F.col("total"), others)).alias("peer_share"),
    )


def forecast_error(demand: DataFrame) -> DataFrame:
    """Per region: bias, MAE, RMSE and MAPE of the stored forecast against demand."""
    both = F.col("demand_mw").isNotNull() & F.col("forecast_demand_mw").isNotNull()
    err = F.when(both, F.col("forecast_demand_mw") - F.col("demand_mw"))
    pct = F.when(both & (F.col("demand_mw") != 0), F.abs(err) / F.abs(F.col("demand_mw")))
    return demand.groupBy("region").agg(
        F.count_if(both).alias("n"),
        F.avg(err).alias("bias"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.avg(pct) * 100).alias("mape"),
    )


def peak_demand_top_days(demand: DataFrame, k: int = 3) -> DataFrame:
    """Per region, the ``k`` UTC days with the highest peak demand (ties to the earlier day)."""
    daily = (
        demand.where(F.col("demand_mw").isNotNull())
        .groupBy("region", utc_day("time").alias("day"))
        .agg(F.max("demand_mw").alias("peak_mw"))
    )
    rank = F.row_number().over(Window.partitionBy("region").orderBy(F.col("peak_mw").desc(), F.col("day")))
    return (
        daily.withColumn("rank", rank.cast(IntegerType()))
        .where(F.col("rank") <= k)
        .select("region", "rank", "day", "peak_mw")
    )


def load_duration_curve(demand: DataFrame) -> DataFrame:
    """Per region: hourly mean load sorted descending, with rank and exceedance share."""
    hourly = (
        demand.where(F.col("demand_mw").isNotNull())
        .groupBy("region", hour_start("time").alias("hour"))
        .agg(F.avg("demand_mw").alias("load_mw"))
    )
    by_load = Window.partitionBy("region").orderBy(F.col("load_mw").desc(), F.col("hour"))
    return (
        hourly.withColumn("rank", F.row_number().over(by_load).cast("long"))
        .withColumn("exceedance", F.col("rank") / F.count(F.lit(1)).over(Window.partitionBy("region")))
        .select("region", "hour", "load_mw", "rank", "exceedance")
    )


def temperature_sensitivity(demand: DataFrame) -> DataFrame:
    """Per region: least-squares line of demand on temperature and its R²."""
    both = demand.where(F.col("demand_mw").isNotNull() & F.col("temperature_c").isNotNull())
    agg = both.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("demand_mw", "temperature_c").alias("slope"),
        F.regr_intercept("demand_mw", "temperature_c").alias("intercept"),
        F.corr("demand_mw", "temperature_c").alias("_r"),
        F.var_pop("temperature_c").alias("_vx"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    return agg.select(
        "region",
        "n",
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok, F.col("_r") * F.col("_r")).alias("r2"),
    )
