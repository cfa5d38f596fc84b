"""Jobs over generation and demand: mix, carbon, capacity, energy, forecasts of record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflux.operators import energy
from gridflux.session import use_utc
from gridflux.sources.tables import scan_table


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [scan_table(spark, root, n) for n in names]


def generation_mix(spark: SparkSession, root: str) -> DataFrame:
    """MW per UTC hour and fuel (sum of station means) and each fuel's share of the hour."""
    (g,) = _tables(spark, root, "power_generation")
    return energy.generation_mix(g)


GENERATION_MIX_SQL = """
WITH s AS (SELECT date_trunc('hour', time) AS hour, station_id, fuel_type, avg(generation_mw) AS m
           FROM power_generation GROUP BY 1, 2, 3),
f AS (SELECT hour, fuel_type, sum(m) AS mw FROM s WHERE m IS NOT NULL GROUP BY 1, 2)
SELECT hour, fuel_type, mw, mw / nullif(sum(mw) OVER (PARTITION BY hour), 0) AS share FROM f
"""


def carbon_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Reported tons per MWh generated, per UTC hour."""
    (g,) = _tables(spark, root, "power_generation")
    return energy.carbon_intensity(g)


CARBON_INTENSITY_SQL = """
WITH s AS (SELECT date_trunc('hour', time) AS hour, station_id, avg(generation_mw) AS m, sum(emissions_tons) AS t
           FROM power_generation GROUP BY 1, 2)
SELECT hour, sum(t) AS tons, sum(m) AS mwh, sum(t) / nullif(sum(m), 0) AS intensity FROM s GROUP BY 1
"""


def capacity_factor_stats(spark: SparkSession, root: str) -> DataFrame:
    """Capacity factor statistics per fuel and the samples outside the expected band."""
    (g,) = _tables(spark, root, "power_generation")
    return energy.capacity_factor_stats(g)


CAPACITY_FACTOR_STATS_SQL = """
SELECT fuel_type, count(*)::BIGINT AS rows, avg(capacity_factor) AS mean_factor, min(capacity_factor) AS min_factor,
       max(capacity_factor) AS max_factor,
       (count(*) FILTER (WHERE capacity_factor IS NOT NULL AND (
          CASE WHEN fuel_type = 'hydro' THEN capacity_factor < 0.70 OR capacity_factor > 0.95
               ELSE capacity_factor < 0.20 OR capacity_factor > 0.45 END)))::BIGINT AS outside_band
FROM power_generation GROUP BY 1
"""


def capacity_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Registered stations whose output exceeded 1.2 times capacity: count and worst case."""
    g, st = _tables(spark, root, "power_generation", "grid_stations")
    return energy.capacity_breaches(g, st)


CAPACITY_BREACHES_SQL = """
SELECT g.station_id, any_value(s.capacity_mw) AS capacity_mw, count(*)::BIGINT AS breach_count,
       max(g.generation_mw) AS max_generation_mw
FROM power_generation g JOIN grid_stations s USING (station_id)
WHERE s.capacity_mw IS NOT NULL AND g.generation_mw IS NOT NULL AND g.generation_mw > s.capacity_mw * 1.2
GROUP BY 1
"""


def daily_station_energy(spark: SparkSession, root: str) -> DataFrame:
    """MWh per station and UTC day from hourly mean output."""
    (g,) = _tables(spark, root, "power_generation")
    return energy.daily_station_energy(g)


DAILY_STATION_ENERGY_SQL = """
WITH h AS (SELECT date_trunc('hour', time) AS hour, station_id, avg(generation_mw) AS m, count(generation_mw) AS c
           FROM power_generation GROUP BY 1, 2)
SELECT station_id, CAST(hour AS DATE) AS day, sum(c)::BIGINT AS samples, sum(m) AS mwh FROM h GROUP BY 1, 2
HAVING sum(c) > 0
"""


def renewable_share(spark: SparkSession, root: str) -> DataFrame:
    """Daily hydro, wind and solar MWh against total MWh."""
    (g,) = _tables(spark, root, "power_generation")
    return energy.renewable_share(g)


RENEWABLE_SHARE_SQL = """
WITH h AS (SELECT date_trunc('hour', time) AS hour, station_id, fuel_type, avg(generation_mw) AS m
           FROM power_generation GROUP BY 1, 2, 3)
SELECT CAST(hour AS DATE) AS day,
       sum(CASE WHEN fuel_type IN ('hydro', 'wind', 'solar') THEN m ELSE 0 END) AS renewable_mwh,
       sum(m) AS total_mwh,
       sum(CASE WHEN fuel_type IN ('hydro', 'wind', 'solar') THEN m ELSE 0 END) / nullif(sum(m), 0) AS share
FROM h WHERE m IS NOT NULL GROUP BY 1
"""


def top_emitting_stations(spark: SparkSession, root: str) -> DataFrame:
    """The five stations with the largest reported emissions."""
    (g,) = _tables(spark, root, "power_generation")
    return energy.top_emitting_stations(g)


TOP_EMITTING_STATIONS_SQL = """
SELECT rank, station_id, tons FROM (
  SELECT station_id, sum(emissions_tons) AS tons,
         row_number() OVER (ORDER BY sum(emissions_tons) DESC, station_id)::INTEGER AS rank
  FROM power_generation WHERE emissions_tons IS NOT NULL GROUP BY 1) WHERE rank <= 5
"""


def ramp_rate_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Fastest rise and fall of each station's output per minute."""
    (g,) = _tables(spark, root, "power_generation")
    return energy.ramp_rate_extremes(g)


RAMP_RATE_EXTREMES_SQL = """
WITH e AS (SELECT DISTINCT * FROM power_generation WHERE generation_mw IS NOT NULL),
o AS (SELECT station_id, time, generation_mw AS mw,
             lag(time) OVER w AS pt, lag(generation_mw) OVER w AS pm
      FROM e WINDOW w AS (PARTITION BY station_id ORDER BY time, generation_mw)),
p AS (SELECT station_id, time, (mw - pm) / ((epoch_us(time) - epoch_us(pt))::DOUBLE / 60000000) AS ramp
      FROM o WHERE pt IS NOT NULL AND pt <> time),
u AS (SELECT station_id, ramp, time, row_number() OVER (PARTITION BY station_id ORDER BY ramp DESC, time) AS r FROM p),
d AS (SELECT station_id, ramp, time, row_number() OVER (PARTITION BY station_id ORDER BY ramp, time) AS r FROM p)
SELECT u.station_id, u.ramp AS max_up, u.time AS max_up_time, d.ramp AS max_down, d.time AS max_down_time
FROM u JOIN d ON u.station_id = d.station_id AND u.r = 1 AND d.r = 1
"""


def emissions_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Generation rows with missing emissions estimated from fuel factors."""
    g, f = _tables(spark, root, "power_generation", "emission_factors")
    return energy.emissions_backfill(g, f)


EMISSIONS_BACKFILL_SQL = """
WITH t AS (SELECT DISTINCT station_id, time FROM power_generation),
p AS (SELECT station_id, time, lag(time) OVER (PARTITION BY station_id ORDER BY time) AS pt FROM t),
j AS (SELECT g.*, p.pt, f.tons_per_mwh,
             CASE WHEN g.generation_mw IS NOT NULL THEN greatest(g.generation_mw, 0) END * ((epoch_us(g.time) - epoch_us(p.pt))::DOUBLE / 3600000000) * f.tons_per_mwh AS est
      FROM power_generation g LEFT JOIN p USING (station_id, time) LEFT JOIN emission_factors f USING (fuel_type))
SELECT time, station_id, generation_mw, capacity_factor, fuel_type,
       CASE WHEN emissions_tons IS NOT NULL THEN emissions_tons ELSE est END AS emissions_tons,
       CASE WHEN emissions_tons IS NOT NULL THEN false WHEN est IS NOT NULL THEN true END AS estimated
FROM j
"""


def demand_vs_generation(spark: SparkSession, root: str) -> DataFrame:
    """Hourly total demand, total generation and the surplus."""
    d, g = _tables(spark, root, "power_demand", "power_generation")
    return energy.demand_vs_generation(d, g)


HOURLY_DEMAND_SQL = """(SELECT hour, sum(m) AS demand_mw FROM (
    SELECT date_trunc('hour', time) AS hour, region, avg(demand_mw) AS m FROM power_demand GROUP BY 1, 2) GROUP BY 1)"""

DEMAND_VS_GENERATION_SQL = f"""
WITH d AS {HOURLY_DEMAND_SQL},
g AS (SELECT hour, sum(m) AS generation_mw FROM (
    SELECT date_trunc('hour', time) AS hour, station_id, avg(generation_mw) AS m FROM power_generation GROUP BY 1, 2)
    GROUP BY 1)
SELECT coalesce(d.hour, g.hour) AS hour, d.demand_mw, g.generation_mw, g.generation_mw - d.demand_mw AS surplus_mw
FROM d FULL OUTER JOIN g ON d.hour = g.hour
WHERE d.demand_mw IS NOT NULL OR g.generation_mw IS NOT NULL
"""


def demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean, peak and load factor per region and UTC hour of day."""
    (d,) = _tables(spark, root, "power_demand")
    return energy.demand_profile(d)


DEMAND_PROFILE_SQL = """
SELECT region, hour(time)::INTEGER AS hour_of_day, avg(demand_mw) AS mean_mw, max(demand_mw) AS peak_mw,
       CASE WHEN max(demand_mw) > 0 THEN avg(demand_mw) / max(demand_mw) END AS load_factor
FROM power_demand WHERE demand_mw IS NOT NULL GROUP BY 1, 2
"""


def demand_profile_local(spark: SparkSession, root: str) -> DataFrame:
    """Mean, peak and load factor per region and hour of day on the region's own clock."""
    d, z = _tables(spark, root, "power_demand", "region_time_zones")
    return energy.demand_profile_local(d, z)


DEMAND_PROFILE_LOCAL_SQL = """
WITH z AS (SELECT region, time_zone FROM region_time_zones WHERE time_zone IN (SELECT name FROM pg_timezone_names())),
d AS (SELECT d.*, coalesce(z.time_zone, 'UTC') AS time_zone FROM power_demand d LEFT JOIN z ON d.region = z.region)
SELECT region, time_zone, hour(timezone(time_zone, time))::INTEGER AS hour_of_day, avg(demand_mw) AS mean_mw,
       max(demand_mw) AS peak_mw, CASE WHEN max(demand_mw) > 0 THEN avg(demand_mw) / max(demand_mw) END AS load_factor
FROM d WHERE demand_mw IS NOT NULL GROUP BY 1, 2, 3
"""


def forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """Bias, MAE, RMSE and MAPE of the stored demand forecast per region."""
    (d,) = _tables(spark, root, "power_demand")
    return energy.forecast_error(d)


FORECAST_ERROR_SQL = """
SELECT region, count(e)::BIGINT AS n, avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       100 * avg(CASE WHEN demand_mw <> 0 THEN abs(e) / abs(demand_mw) END) AS mape
FROM (SELECT region, demand_mw, CASE WHEN demand_mw IS NOT NULL AND forecast_demand_mw IS NOT NULL
                                     THEN forecast_demand_mw - demand_mw END AS e FROM power_demand)
GROUP BY 1
"""


def peak_demand_top_days(spark: SparkSession, root: str) -> DataFrame:
    """The three days of highest peak demand per region."""
    (d,) = _tables(spark, root, "power_demand")
    return energy.peak_demand_top_days(d)


PEAK_DEMAND_TOP_DAYS_SQL = """
SELECT region, rank, day, peak_mw FROM (
  SELECT region, day, peak_mw, row_number() OVER (PARTITION BY region ORDER BY peak_mw DESC, day)::INTEGER AS rank
  FROM (SELECT region, CAST(time AS DATE) AS day, max(demand_mw) AS peak_mw FROM power_demand
        WHERE demand_mw IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 3
"""


def load_duration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Hourly regional load sorted high to low, with rank and exceedance share."""
    (d,) = _tables(spark, root, "power_demand")
    return energy.load_duration_curve(d)


LOAD_DURATION_CURVE_SQL = """
SELECT region, hour, load_mw, rank, rank / count(*) OVER (PARTITION BY region) AS exceedance FROM (
  SELECT region, hour, load_mw, row_number() OVER (PARTITION BY region ORDER BY load_mw DESC, hour)::BIGINT AS rank
  FROM (SELECT region, date_trunc('hour', time) AS hour, avg(demand_mw) AS load_mw FROM power_demand
        WHERE demand_mw IS NOT NULL GROUP BY 1, 2))
"""


def temperature_demand_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares sensitivity of demand to temperature per region, with R²."""
    (d,) = _tables(spark, root, "power_demand")
    return energy.temperature_sensitivity(d)


TEMPERATURE_DEMAND_SENSITIVITY_SQL = """
SELECT region, count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND var_pop(temperature_c) > 0 THEN regr_slope(demand_mw, temperature_c) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(temperature_c) > 0 THEN regr_intercept(demand_mw, temperature_c) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(temperature_c) > 0 THEN power(corr(demand_mw, temperature_c), 2) END AS r2
FROM power_demand WHERE demand_mw IS NOT NULL AND temperature_c IS NOT NULL GROUP BY 1
"""
