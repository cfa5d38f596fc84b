"""Station registry maintenance, versioned history, outages and availability."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from gridflux.functions.grid import MICROS_PER_HOUR, hours_between
from gridflux.operators.joins import bounded_broadcast

STATE_COLUMNS = ["station_name", "station_type", "latitude", "longitude", "capacity_mw", "region"]


def _ts(value: datetime) -> Column:
    return F.lit(value).cast(TimestampType())


def winning_changes(updates: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """One change per station: the greatest ``changed_at``; among differing changes tied on it,
    the greatest station_name, then the greatest capacity_mw (NULL lowest).

    A ``max(struct(...))`` aggregate encodes that order directly and combines
    map-side, so a station with many changes costs no more than one with few.
    """
    if as_of is not None:
        updates = updates.where(F.col("changed_at") <= _ts(as_of))
    order = ["changed_at", "station_name", "capacity_mw", "station_type", "region", "latitude", "longitude"]
    best = F.max(F.struct(*order)).alias("w")
    return updates.groupBy("station_id").agg(best).select(
        "station_id", *[F.col(f"w.{c}").alias(c) for c in STATE_COLUMNS], F.col("w.changed_at").alias("changed_at")
    )


def upsert_stations(stations: DataFrame, updates: DataFrame, as_of: datetime) -> DataFrame:
    """Apply the change feed: changed stations take the change's columns (NULLs included),
    keep ``created_at`` and get ``updated_at = as_of``; new stations get both audit times
    ``as_of``; unchanged stations stay as they are."""
    change = winning_changes(updates, as_of)
    c = change.select("station_id", *[F.col(s).alias(f"_new_{s}") for s in STATE_COLUMNS], F.lit(True).alias("_chg"))
    joined = stations.withColumn("_reg", F.lit(True)).join(c, "station_id", "full_outer")
    changed = F.col("_chg").isNotNull()
    registered = F.col("_reg").isNotNull()
    cols = [F.when(changed, F.col(f"_new_{s}")).otherwise(F.col(s)).alias(s) for s in STATE_COLUMNS]
    return joined.select(
        "station_id",
        *cols,
        F.when(registered, F.col("created_at")).otherwise(_ts(as_of)).alias("created_at"),
        F.when(changed, _ts(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def station_history(stations: DataFrame, updates: DataFrame) -> DataFrame:
    """Versioned history: the registry row from ``created_at``, then one version per distinct
    ``changed_at`` of the station's changes, each valid until the next version starts."""
    first = stations.select("station_id", *STATE_COLUMNS, F.col("created_at").alias("valid_from"))
    order = ["station_name", "capacity_mw", "station_type", "region", "latitude", "longitude"]
    per_instant = (
        updates.groupBy("station_id", "changed_at")
        .agg(F.max(F.struct(*order)).alias("w"))
        .select("station_id", *[F.col(f"w.{c}").alias(c) for c in STATE_COLUMNS], F.col("changed_at").alias("valid_from"))
    )
    versions = first.unionByName(per_instant)
    w = Window.partitionBy("station_id").orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(w)).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def valid_outages(outages: DataFrame) -> DataFrame:
    """Drop records that end before they start."""
    return outages.where(F.col("ended_at").isNull() | (F.col("ended_at") >= F.col("started_at")))


def station_availability(stations: DataFrame, outages: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Per registered station: merged outage intervals within ``[start, end)``, their hours and
    availability. Overlapping, touching and repeated reports merge into one interval."""
    lo, hi = _ts(start), _ts(end)
    iv = valid_outages(outages).select(
        "station_id",
        F.greatest(F.col("started_at"), lo).alias("s"),
        F.least(F.coalesce(F.col("ended_at"), hi), hi).alias("e"),
    ).where(F.col("s") < F.col("e"))
    # Gaps and islands: an interval opens a new island when it starts after every earlier end.
    w = Window.partitionBy("station_id").orderBy("s", "e")
    reach = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    iv = iv.withColumn("_new", F.when(reach.isNull() | (F.col("s") > reach), 1).otherwise(0))
    iv = iv.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = iv.groupBy("station_id", "_island").agg(F.min("s").alias("s"), F.max("e").alias("e"))
    per_station = merged.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("outage_count"), F.sum(hours_between("e", "s")).alias("outage_hours")
    )
    window_hours = (end - start).total_seconds() / 3600.0
    return (
        stations.select("station_id")
        .distinct()
        .join(per_station, "station_id", "left")
        .select(
            "station_id",
            F.coalesce("outage_count", F.lit(0)).cast("long").alias("outage_count"),
            F.coalesce("outage_hours", F.lit(0.0)).alias("outage_hours"),
        )
        .withColumn("availability", 1 - F.col("outage_hours") / F.lit(window_hours))
    )


def stations_out_by_hour(outages: DataFrame, hours: DataFrame) -> DataFrame:
    """Distinct (station_id, hour) where the station is in outage at the hour start.

    Each outage is expanded to the hour starts it covers; an ongoing outage runs
    to the last hour in ``hours``. Expansion size follows outage duration.
    """
    last = hours.agg(F.max("hour").alias("h")).first()["h"]  # one row
    if last is None:
        return outages.select("station_id", F.lit(None).cast("timestamp").alias("hour")).limit(0)
    iv = valid_outages(outages).withColumn("_last", F.lit(last).cast("timestamp"))
    first_hour = F.timestamp_micros(
        F.ceil(F.unix_micros("started_at") / F.lit(MICROS_PER_HOUR)).cast("long") * MICROS_PER_HOUR
    )
    # ended_at is exclusive: the last covered hour start is strictly before it.
    end_excl = F.coalesce(F.col("ended_at"), F.col("_last") + F.expr("INTERVAL 1 HOUR"))
    last_hour = F.timestamp_micros(
        F.floor((F.unix_micros(end_excl) - 1) / F.lit(MICROS_PER_HOUR)).cast("long") * MICROS_PER_HOUR
    )
    spans = iv.select("station_id", first_hour.alias("a"), last_hour.alias("b")).where(F.col("a") <= F.col("b"))
    return spans.select(
        "station_id", F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    ).distinct()


def reserve_margin(demand_hourly: DataFrame, stations: DataFrame, outages: DataFrame) -> DataFrame:
    """Per hour with demand: capacity of registered stations not in outage, minus demand."""
    fleet = stations.where(F.col("capacity_mw").isNotNull() & (F.col("capacity_mw") > 0)).select(
        "station_id", "capacity_mw"
    )
    fleet_dim = bounded_broadcast(fleet)
    total = fleet.agg(F.sum("capacity_mw").alias("t")).first()["t"]  # one row
    out = (
        stations_out_by_hour(outages, demand_hourly)
        .join(fleet_dim, "station_id")
        .groupBy("hour")
        .agg(F.sum("capacity_mw").alias("_out"))
    )
    joined = demand_hourly.join(out, "hour", "left")
    available = F.lit(float(total or 0.0)) - F.coalesce(F.col("_out"), F.lit(0.0))
    return joined.select(
        "hour",
        "demand_mw",
        available.alias("available_mw"),
    ).withColumn("margin_mw", F.col("available_mw") - F.col("demand_mw")).withColumn(
        "margin_pct", F.when(F.col("demand_mw") != 0, 100 * F.col("margin_mw") / F.col("demand_mw"))
    )


def distinct_outages(outages: DataFrame) -> DataFrame:
    """Reports with the same station and start are one outage, named by the smallest id."""
    return outages.groupBy("station_id", "started_at").agg(F.min("outage_id").alias("outage_id"))


def health_before_outage(health: DataFrame, outages: DataFrame, days: int = 7) -> DataFrame:
    """Per outage: mean health over the ``days`` days before its start date, days scored and the
    previous day's score. The look-back is expanded to ``days`` keys per outage and equi-joined."""
    o = distinct_outages(outages).withColumn("_d", F.to_date("started_at"))
    probes = o.select(
        "outage_id", "station_id", "started_at", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("_k"), "_d"
    ).withColumn("day", F.date_sub("_d", F.col("_k")))
    scored = probes.join(health.select("station_id", "day", "health"), ["station_id", "day"], "left")
    return scored.groupBy("outage_id", "station_id", "started_at").agg(
        F.count("health").cast("int").alias("days_scored"),
        F.avg("health").alias("mean_health_7d"),
        F.max(F.when(F.col("_k") == 1, F.col("health"))).alias("health_prev_day"),
    )


def remaining_life(health: DataFrame, origin: datetime, start: datetime, end: datetime, floor: float = 50.0) -> DataFrame:
    """Per station: least-squares slope of daily health, fitted value at the last day, and days
    until the line reaches ``floor`` (0 if already there, NULL if not falling)."""
    x = F.datediff(F.col("day"), F.lit(origin.date())).cast("double")
    h = health.where((F.col("day") >= F.lit(start.date())) & (F.col("day") <= F.lit(end.date()))).withColumn("x", x)
    fit = h.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("health", "x").alias("b"),
        F.regr_intercept("health", "x").alias("a"),
        F.max("x").alias("x_last"),
    )
    ok = F.col("n") >= 2
    last_fit = F.col("a") + F.col("b") * F.col("x_last")
    remaining = (
        F.when(last_fit <= floor, F.lit(0.0)).when(F.col("b") < 0, (F.lit(floor) - last_fit) / F.col("b"))
    )
    return fit.select(
        "station_id",
        F.when(ok, F.col("b")).alias("slope"),
        F.when(ok, last_fit).alias("last_fit"),
        F.when(ok, remaining).alias("remaining_days"),
    )


def health_watchlist(health: DataFrame, floor: float = 80.0, drop: float = 5.0, days: int = 7) -> DataFrame:
    """Station-days to look at: health below ``floor`` ('low'), or at least ``drop`` points below
    the same station's score ``days`` days earlier ('falling'), or both. The earlier score is
    an equi-join on (station, day − days), so no per-station ordering is needed."""
    earlier = health.select("station_id", F.date_add("day", days).alias("day"), F.col("health").alias("_before"))
    j = health.join(earlier, ["station_id", "day"], "left").withColumn("change_7d", F.col("health") - F.col("_before"))
    low = F.col("health") < floor
    falling = F.coalesce(F.col("change_7d") <= -drop, F.lit(False))
    reason = F.when(low & falling, "both").when(low, "low").when(falling, "falling")
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "station_id", "day", "health", "change_7d", "reason"
    )
