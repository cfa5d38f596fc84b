"""Wide tables for analysts and models: station performance, outage training rows, regional footprint."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflux.operators import footprint, stations
from gridflux.plans import energy, grid, sensors
from gridflux.session import materialize, run_dir, use_utc
from gridflux.sources import store
from gridflux.sources.tables import read_tables

FIRST_DAY, LAST_DAY = date(2024, 1, 1), date(2024, 1, 28)
LAST_LABELLED_DAY = date(2024, 1, 21)


def _stored(table: DataFrame, name: str) -> DataFrame:
    path = run_dir(table.sparkSession, name) + f"/{name}"
    table.write.parquet(path)
    return store.read_written(table.sparkSession, path, table.schema)


def regional_carbon_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Hourly emissions of each region's electricity use, its own generation first."""
    use_utc(spark)
    return footprint.regional_footprint(
        *read_tables(spark, root, "power_demand", "power_generation", "grid_stations", "emission_factors")
    )


REGIONAL_CARBON_FOOTPRINT_SQL = """
WITH e AS (SELECT hour, station_id, greatest(m, 0) AS mwh, greatest(m, 0) * tons_per_mwh AS tons FROM (
             SELECT date_trunc('hour', time) AS hour, station_id, fuel_type, avg(generation_mw) AS m FROM power_generation
             WHERE generation_mw IS NOT NULL AND NOT isnan(generation_mw) GROUP BY 1, 2, 3) JOIN emission_factors USING (fuel_type)),
o AS (SELECT hour, region, sum(mwh) AS mwh, sum(tons) AS tons FROM e JOIN grid_stations USING (station_id) GROUP BY 1, 2),
a AS (SELECT hour, sum(mwh) AS mwh, sum(tons) AS tons FROM e GROUP BY 1),
d AS (SELECT region, date_trunc('hour', time) AS hour, avg(demand_mw) AS mwh FROM power_demand
      WHERE demand_mw IS NOT NULL AND NOT isnan(demand_mw) GROUP BY 1, 2),
j AS (SELECT d.region, d.hour, d.mwh AS demand_mwh, coalesce(o.mwh, 0.0) AS own_mwh,
             greatest(d.mwh - coalesce(o.mwh, 0.0), 0.0) AS imported_mwh, o.tons / nullif(o.mwh, 0) AS own_rate,
             a.tons / nullif(a.mwh, 0) AS grid_rate
      FROM d LEFT JOIN o ON o.region = d.region AND o.hour = d.hour LEFT JOIN a ON a.hour = d.hour)
SELECT region, hour, demand_mwh, own_mwh, imported_mwh,
       CASE WHEN own_mwh > 0 THEN (demand_mwh - imported_mwh) * own_rate ELSE 0 END
       + CASE WHEN imported_mwh > 0 THEN imported_mwh * grid_rate ELSE 0 END AS tons
FROM j
"""


def station_performance_mart(
    spark: SparkSession, root: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Energy, emissions, availability, health, remaining life and anomalies, one row per station.

    Every part is one row per station before it is joined. Stations that only the feeds name are there
    too, with ``registered`` false. Written with the run and read back."""
    use_utc(spark)
    (registry,) = read_tables(spark, root, "grid_stations")
    health = materialize(sensors.equipment_health_table(spark, root))
    within = F.col("day").between(first, last)
    emitted = energy.emissions_backfill(spark, root).where(F.to_date("time").between(first, last)).distinct()
    parts = [
        registry.select("station_id", F.lit(True).alias("registered")).distinct(),
        energy.daily_station_energy(spark, root).where(within).groupBy("station_id").agg(F.sum("mwh").alias("mwh")),
        emitted.groupBy("station_id").agg(F.sum("emissions_tons").alias("emissions_tons")),
        sensors.anomaly_rate_daily(spark, root).where(within).groupBy("station_id").agg(
            F.sum("readings").alias("readings"), (F.sum("anomalous") / F.sum("readings")).alias("anomaly_rate")
        ),
    ]
    mart = parts[0]
    for part in parts[1:]:  # each of these may name stations that the others lack
        mart = mart.join(part, "station_id", "full")
    for part in (
        grid.station_availability(spark, root).select("station_id", "outage_hours", "availability"),
        health.where(within).groupBy("station_id").agg(F.avg("health").alias("mean_health")),
        stations.remaining_life(health, grid.WINDOW_START, grid.WINDOW_START, grid.HEALTH_FIT_END)
        .select("station_id", "remaining_days"),
    ):
        mart = mart.join(part, "station_id", "left")
    return _stored(
        mart.select(
            "station_id", F.coalesce("registered", F.lit(False)).alias("registered"), "mwh", "emissions_tons",
            "outage_hours", "availability", "mean_health", "remaining_days",
            F.coalesce("readings", F.lit(0)).cast("long").alias("readings"), "anomaly_rate",
        ),
        "station_performance",
    )


_IN_WINDOW = "BETWEEN DATE '2024-01-01' AND DATE '2024-01-28'"
STATION_PERFORMANCE_MART_SQL = f"""
WITH e AS (SELECT station_id, sum(mwh) AS mwh FROM ({energy.DAILY_STATION_ENERGY_SQL}) WHERE day {_IN_WINDOW} GROUP BY 1),
t AS (SELECT station_id, sum(emissions_tons) AS tons FROM (
        SELECT DISTINCT * FROM ({energy.EMISSIONS_BACKFILL_SQL}) WHERE CAST(time AS DATE) {_IN_WINDOW}) GROUP BY 1),
r AS (SELECT station_id, sum(readings)::BIGINT AS n, sum(anomalous) / sum(readings) AS rate
      FROM ({sensors.ANOMALY_RATE_DAILY_SQL}) WHERE day {_IN_WINDOW} GROUP BY 1),
h AS (SELECT station_id, avg(health) AS health FROM ({sensors.EQUIPMENT_HEALTH_SQL}) WHERE day {_IN_WINDOW} GROUP BY 1),
i AS (SELECT station_id FROM grid_stations UNION SELECT station_id FROM t UNION SELECT station_id FROM r)
SELECT i.station_id, i.station_id IN (SELECT station_id FROM grid_stations) AS registered, e.mwh, t.tons AS emissions_tons,
       a.outage_hours, a.availability, h.health AS mean_health, l.remaining_days, coalesce(r.n, 0)::BIGINT AS readings,
       r.rate AS anomaly_rate
FROM i LEFT JOIN e USING (station_id) LEFT JOIN t USING (station_id) LEFT JOIN r USING (station_id) LEFT JOIN h USING (station_id)
LEFT JOIN ({grid.STATION_AVAILABILITY_SQL}) a USING (station_id) LEFT JOIN ({grid.REMAINING_USEFUL_LIFE_SQL}) l USING (station_id)
"""


def outage_training_set(
    spark: SparkSession, root: str, first: date = FIRST_DAY, last: date = LAST_LABELLED_DAY
) -> DataFrame:
    """What was known of each station at the end of each day, labelled with outages of the next seven days.

    Rows timed after a day's end change only that day's label. Written with the run and read back."""
    use_utc(spark)
    registry, changes, outages = read_tables(spark, root, "grid_stations", "station_updates", "outage_records")
    week = Window.partitionBy("station_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    days = materialize(
        sensors.equipment_health_table(spark, root)
        .withColumn("health_7d", F.avg("health").over(week)).where(F.col("day").between(first, last))
        .withColumn("cutoff", F.date_add("day", 1).cast("timestamp"))
    )
    ends = days.select("station_id", "day", "cutoff")
    known = F.col("valid_from") < F.col("cutoff")
    version = F.max_by(F.struct("station_type", "capacity_mw", "region"), "valid_from").alias("version")
    versions = ends.join(stations.station_history(registry, changes), "station_id").where(known)
    starts = ends.join(outages.select("station_id", "started_at").distinct(), "station_id")
    past = F.col("started_at") < F.col("cutoff")
    soon = ~past & (F.col("started_at") < F.col("cutoff") + F.expr("interval 7 days"))
    history = starts.groupBy("station_id", "day").agg(
        F.count_if(past).alias("past_outages"), F.max(F.when(past, F.col("started_at"))).alias("latest"),
        F.max(soon.cast("int")).alias("label"),
    )
    since = (F.unix_micros("cutoff") - F.unix_micros("latest")) / F.lit(86_400_000_000.0)
    key = ["station_id", "day"]
    return _stored(
        days.join(energy.daily_station_energy(spark, root).select(*key, "mwh"), key, "left")
        .join(versions.groupBy(key).agg(version), key, "left").join(history, key, "left")
        .select(
            *key, "health", "health_7d", "mwh", "version.*",
            F.coalesce("past_outages", F.lit(0)).cast("long").alias("past_outages"),
            since.alias("days_since_outage"), F.coalesce("label", F.lit(0)).alias("label"),
        ),
        "outage_training",
    )


OUTAGE_TRAINING_SET_SQL = f"""
WITH b AS (SELECT station_id, day, health, CAST(day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AS cutoff,
                  avg(health) OVER (PARTITION BY station_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS health_7d
           FROM ({sensors.EQUIPMENT_HEALTH_SQL})),
d AS (SELECT * FROM b WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-01-21'),
v AS (SELECT * FROM (
        SELECT d.station_id, d.day, v.station_type, v.capacity_mw, v.region,
               row_number() OVER (PARTITION BY d.station_id, d.day ORDER BY v.valid_from DESC) AS place
        FROM d JOIN ({grid.STATION_HISTORY_VERSIONS_SQL}) v ON v.station_id = d.station_id AND v.valid_from < d.cutoff) WHERE place = 1),
o AS (SELECT d.station_id, d.day, count(*) FILTER (WHERE started_at < cutoff) AS n, max(started_at) FILTER (WHERE started_at < cutoff) AS latest,
             bool_or(started_at >= cutoff AND started_at < cutoff + INTERVAL 7 DAY) AS soon
      FROM d JOIN (SELECT DISTINCT station_id, started_at FROM outage_records) USING (station_id) GROUP BY 1, 2)
SELECT d.station_id, d.day, d.health, d.health_7d, e.mwh, v.station_type, v.capacity_mw, v.region, coalesce(o.n, 0)::BIGINT AS past_outages,
       (epoch_us(d.cutoff) - epoch_us(o.latest)) / 86400000000.0::DOUBLE AS days_since_outage, coalesce(o.soon, false)::INTEGER AS label
FROM d LEFT JOIN ({energy.DAILY_STATION_ENERGY_SQL}) e USING (station_id, day) LEFT JOIN v USING (station_id, day)
LEFT JOIN o USING (station_id, day)
"""
