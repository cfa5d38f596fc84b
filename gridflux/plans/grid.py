"""Jobs over the station registry, outages, market prices and weather, plus raw-table loads."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.operators import energy, market, quality, stations, weather
from gridflux.plans.sensors import EQUIPMENT_HEALTH_SQL, equipment_health_table
from gridflux.session import run_dir, use_utc
from gridflux.sources import store
from gridflux.sources.tables import scan_table

UTC = timezone.utc
REGISTRY_AS_OF = datetime(2024, 1, 29, tzinfo=UTC)
WINDOW_START = datetime(2024, 1, 1, tzinfo=UTC)
WINDOW_END = datetime(2024, 1, 29, tzinfo=UTC)
PRICE_AS_OF = datetime(2024, 1, 28, 12, tzinfo=UTC)
HEALTH_FIT_END = datetime(2024, 1, 28, tzinfo=UTC)


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [scan_table(spark, root, n) for n in names]


# ----------------------------------------------------------------------------- registry


def station_registry_upsert(spark: SparkSession, root: str, as_of: datetime = REGISTRY_AS_OF) -> DataFrame:
    """Apply the change feed and publish the registry as a new snapshot; return the snapshot."""
    st, up = _tables(spark, root, "grid_stations", "station_updates")
    table = run_dir(spark, "station_registry") + "/grid_stations"
    store.publish_version(stations.upsert_stations(st, up, as_of), table)
    return store.read_current(spark, table)


_CHANGE_ORDER = ("station_name DESC NULLS LAST, capacity_mw DESC NULLS LAST, station_type DESC NULLS LAST, "
                 "region DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST")
_STATE = ["station_name", "station_type", "latitude", "longitude", "capacity_mw", "region"]

STATION_REGISTRY_UPSERT_SQL = f"""
WITH w AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY changed_at DESC, {_CHANGE_ORDER}) AS rn
  FROM station_updates WHERE changed_at <= TIMESTAMPTZ '2024-01-29 00:00:00+00') WHERE rn = 1)
SELECT coalesce(g.station_id, w.station_id) AS station_id,
  {', '.join(f'CASE WHEN w.station_id IS NOT NULL THEN w.{c} ELSE g.{c} END AS {c}' for c in _STATE)},
  CASE WHEN g.station_id IS NOT NULL THEN g.created_at ELSE TIMESTAMPTZ '2024-01-29 00:00:00+00' END AS created_at,
  CASE WHEN w.station_id IS NOT NULL THEN TIMESTAMPTZ '2024-01-29 00:00:00+00' ELSE g.updated_at END AS updated_at
FROM grid_stations g FULL OUTER JOIN w ON g.station_id = w.station_id
"""


def station_history_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versioned station history, published as a new snapshot that replaces the previous one."""
    st, up = _tables(spark, root, "grid_stations", "station_updates")
    table = run_dir(spark, "station_history") + "/station_history"
    store.publish_version(stations.station_history(st, up), table)
    return store.read_current(spark, table)


STATION_HISTORY_VERSIONS_SQL = f"""
WITH ch AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, changed_at ORDER BY {_CHANGE_ORDER}) AS rn
  FROM station_updates) WHERE rn = 1),
v AS (SELECT station_id, {', '.join(_STATE)}, created_at AS valid_from FROM grid_stations
      UNION ALL SELECT station_id, {', '.join(_STATE)}, changed_at FROM ch)
SELECT *, lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from) IS NULL AS is_current
FROM v
"""


def station_availability(spark: SparkSession, root: str) -> DataFrame:
    """Merged outage hours and availability per registered station over the window."""
    st, o = _tables(spark, root, "grid_stations", "outage_records")
    return stations.station_availability(st, o, WINDOW_START, WINDOW_END)


STATION_AVAILABILITY_SQL = """
WITH iv AS (
  SELECT station_id, greatest(started_at, TIMESTAMPTZ '2024-01-01 00:00:00+00') AS s,
         least(coalesce(ended_at, TIMESTAMPTZ '2024-01-29 00:00:00+00'), TIMESTAMPTZ '2024-01-29 00:00:00+00') AS e
  FROM outage_records WHERE ended_at IS NULL OR ended_at >= started_at),
m AS (SELECT *, max(e) OVER (PARTITION BY station_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
      FROM iv WHERE s < e),
n AS (SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
                OVER (PARTITION BY station_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS island FROM m),
g AS (SELECT station_id, island, min(s) AS s, max(e) AS e FROM n GROUP BY 1, 2),
p AS (SELECT station_id, count(*) AS c, sum((epoch_us(e) - epoch_us(s))::DOUBLE / 3600000000) AS h FROM g GROUP BY 1)
SELECT st.station_id, coalesce(p.c, 0)::BIGINT AS outage_count, coalesce(p.h, 0.0) AS outage_hours,
       1 - coalesce(p.h, 0.0) / 672 AS availability
FROM (SELECT DISTINCT station_id FROM grid_stations) st LEFT JOIN p USING (station_id)
"""


def reserve_margin(spark: SparkSession, root: str) -> DataFrame:
    """Hourly capacity of stations not in outage against total demand."""
    d, st, o = _tables(spark, root, "power_demand", "grid_stations", "outage_records")
    return stations.reserve_margin(energy.hourly_demand(d), st, o)


_HOURLY_DEMAND = """(SELECT hour, sum(m) AS demand_mw FROM (
    SELECT date_trunc('hour', time) AS hour, region, avg(demand_mw) AS m FROM power_demand GROUP BY 1, 2) GROUP BY 1)"""

RESERVE_MARGIN_SQL = f"""
WITH d AS {_HOURLY_DEMAND},
f AS (SELECT station_id, capacity_mw FROM grid_stations WHERE capacity_mw > 0),
o AS (SELECT * FROM outage_records WHERE ended_at IS NULL OR ended_at >= started_at),
x AS (SELECT d.hour, sum(f.capacity_mw) AS out_cap FROM d, f
      WHERE EXISTS (SELECT 1 FROM o WHERE o.station_id = f.station_id AND o.started_at <= d.hour
                    AND (o.ended_at > d.hour OR o.ended_at IS NULL)) GROUP BY 1),
a AS (SELECT d.hour, d.demand_mw,
             coalesce((SELECT sum(capacity_mw) FROM f), 0) - coalesce(x.out_cap, 0) AS available_mw
      FROM d LEFT JOIN x USING (hour))
SELECT hour, demand_mw, available_mw, available_mw - demand_mw AS margin_mw,
       CASE WHEN demand_mw <> 0 THEN 100 * (available_mw - demand_mw) / demand_mw END AS margin_pct
FROM a
"""

# ----------------------------------------------------------------------------- health follow-ons


def remaining_useful_life(spark: SparkSession, root: str) -> DataFrame:
    """Days until each station's fitted daily health line reaches 50."""
    health = equipment_health_table(spark, root)
    return stations.remaining_life(health, WINDOW_START, WINDOW_START, HEALTH_FIT_END)


REMAINING_USEFUL_LIFE_SQL = f"""
WITH h AS ({EQUIPMENT_HEALTH_SQL}),
x AS (SELECT station_id, health, (day - DATE '2024-01-01')::DOUBLE AS x FROM h
      WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-01-28'),
f AS (SELECT station_id, count(*) AS n, regr_slope(health, x) AS b, regr_intercept(health, x) AS a, max(x) AS xl
      FROM x GROUP BY 1)
SELECT station_id, CASE WHEN n >= 2 THEN b END AS slope, CASE WHEN n >= 2 THEN a + b * xl END AS last_fit,
       CASE WHEN n >= 2 THEN CASE WHEN a + b * xl <= 50 THEN 0.0 WHEN b < 0 THEN (50 - (a + b * xl)) / b END END
         AS remaining_days
FROM f
"""


def health_before_outage(spark: SparkSession, root: str) -> DataFrame:
    """Station health in the week before each outage."""
    (o,) = _tables(spark, root, "outage_records")
    return stations.health_before_outage(equipment_health_table(spark, root), o)


HEALTH_BEFORE_OUTAGE_SQL = f"""
WITH h AS ({EQUIPMENT_HEALTH_SQL}),
o AS (SELECT station_id, started_at, min(outage_id) AS outage_id FROM outage_records GROUP BY 1, 2)
SELECT o.outage_id, o.station_id, o.started_at, count(h.health)::INTEGER AS days_scored,
       avg(h.health) AS mean_health_7d,
       max(CASE WHEN h.day = CAST(o.started_at AS DATE) - 1 THEN h.health END) AS health_prev_day
FROM o LEFT JOIN h ON h.station_id = o.station_id
  AND h.day >= CAST(o.started_at AS DATE) - 7 AND h.day <= CAST(o.started_at AS DATE) - 1
GROUP BY 1, 2, 3
"""

def station_health_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Daily watch list: stations with health under 80 or 5 points below a week earlier."""
    return stations.health_watchlist(equipment_health_table(spark, root))


STATION_HEALTH_WATCHLIST_SQL = f"""
WITH h AS ({EQUIPMENT_HEALTH_SQL}),
j AS (SELECT a.station_id, a.day, a.health, a.health - b.health AS change_7d
      FROM h a LEFT JOIN h b ON b.station_id = a.station_id AND b.day = a.day - 7)
SELECT station_id, day, health, change_7d,
       CASE WHEN health < 80 AND change_7d <= -5 THEN 'both' WHEN health < 80 THEN 'low' ELSE 'falling' END AS reason
FROM j WHERE health < 80 OR change_7d <= -5
"""

# ----------------------------------------------------------------------------- market


def current_prices(spark: SparkSession, root: str, as_of: datetime = PRICE_AS_OF) -> DataFrame:
    """Latest price per node at the reference instant."""
    (p,) = _tables(spark, root, "market_prices")
    return market.current_prices(p, as_of)


CURRENT_PRICES_SQL = """
SELECT node, time, price_per_mwh FROM (
  SELECT *, row_number() OVER (PARTITION BY node ORDER BY time DESC, price_per_mwh DESC) AS rn
  FROM market_prices WHERE price_per_mwh IS NOT NULL AND time <= TIMESTAMPTZ '2024-01-28 12:00:00+00') WHERE rn = 1
"""


def price_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily price statistics per node, with negative-price counts."""
    (p,) = _tables(spark, root, "market_prices")
    return market.price_daily_stats(p)


PRICE_DAILY_STATS_SQL = """
SELECT node, CAST(time AS DATE) AS day, count(*)::BIGINT AS n, avg(price_per_mwh) AS mean_price,
       min(price_per_mwh) AS min_price, max(price_per_mwh) AS max_price, stddev_samp(price_per_mwh) AS stddev_price,
       (count(*) FILTER (WHERE price_per_mwh < 0))::BIGINT AS negative_count
FROM market_prices WHERE price_per_mwh IS NOT NULL GROUP BY 1, 2
"""


def price_spike_events(spark: SparkSession, root: str) -> DataFrame:
    """Prices above three times the node's trailing 24-hour mean."""
    (p,) = _tables(spark, root, "market_prices")
    return market.price_spikes(p)


PRICE_SPIKE_EVENTS_SQL = """
WITH w AS (
  SELECT node, time, price_per_mwh,
         count(price_per_mwh) OVER r AS n, avg(price_per_mwh) OVER r AS trailing_mean
  FROM market_prices WHERE price_per_mwh IS NOT NULL
  WINDOW r AS (PARTITION BY node ORDER BY epoch_us(time) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING))
SELECT node, time, price_per_mwh, trailing_mean FROM w
WHERE n >= 12 AND trailing_mean > 0 AND price_per_mwh > 3 * trailing_mean
"""


def _merit(spark: SparkSession, root: str) -> DataFrame:
    d, st, c = _tables(spark, root, "power_demand", "grid_stations", "generation_costs")
    return market.merit_order(energy.hourly_demand(d).where(F.col("demand_mw").isNotNull()), st, c)


def merit_order_marginal_cost(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, the cost and id of the station that covers demand in merit order."""
    return _merit(spark, root)


MERIT_ORDER_MARGINAL_COST_SQL = f"""
WITH d AS (SELECT * FROM {_HOURLY_DEMAND} WHERE demand_mw IS NOT NULL),
f AS (SELECT station_id, capacity_mw FROM grid_stations WHERE capacity_mw > 0),
c AS (SELECT station_id, effective_from, max(cost_per_mwh) AS cost FROM generation_costs GROUP BY 1, 2),
hc AS (SELECT d.hour, f.station_id, f.capacity_mw,
              (SELECT c.cost FROM c WHERE c.station_id = f.station_id AND c.effective_from <= d.hour
               ORDER BY c.effective_from DESC LIMIT 1) AS cost
       FROM d, f),
cur AS (SELECT *, sum(capacity_mw) OVER (PARTITION BY hour ORDER BY cost, station_id ROWS UNBOUNDED PRECEDING) AS cum
        FROM hc WHERE cost IS NOT NULL),
m AS (SELECT hour, cost, station_id FROM (
        SELECT cur.hour, cur.cost, cur.station_id,
               row_number() OVER (PARTITION BY cur.hour ORDER BY cur.cost, cur.station_id) AS rn
        FROM cur JOIN d ON cur.hour = d.hour WHERE cur.cum >= d.demand_mw) WHERE rn = 1)
SELECT d.hour, d.demand_mw, m.cost AS marginal_cost, m.station_id AS marginal_station
FROM d LEFT JOIN m ON d.hour = m.hour
"""


def trade_signals(spark: SparkSession, root: str, margin: float = 5.0) -> DataFrame:
    """Buy, sell or hold per node and hour from price against marginal cost."""
    (p,) = _tables(spark, root, "market_prices")
    return market.trade_signals(p, _merit(spark, root), margin)


TRADE_SIGNALS_SQL = f"""
WITH mo AS ({MERIT_ORDER_MARGINAL_COST_SQL}),
p AS (SELECT node, date_trunc('hour', time) AS hour, avg(price_per_mwh) AS price FROM market_prices
      WHERE price_per_mwh IS NOT NULL GROUP BY 1, 2)
SELECT p.node, p.hour, p.price, mo.marginal_cost AS cost,
       CASE WHEN mo.marginal_cost IS NULL THEN NULL WHEN p.price > mo.marginal_cost + 5 THEN 'sell'
            WHEN p.price < mo.marginal_cost - 5 THEN 'buy' ELSE 'hold' END AS signal
FROM p LEFT JOIN mo ON p.hour = mo.hour
"""

# ----------------------------------------------------------------------------- weather


def weather_observations(spark: SparkSession, root: str) -> DataFrame:
    """Stored weather payloads flattened to one observation per region."""
    (w,) = _tables(spark, root, "weather_payloads")
    return weather.flatten_weather(w)


def weather_payload_load(spark: SparkSession, root: str) -> DataFrame:
    """Flatten stored payloads and write the flat weather table; return it as read back."""
    path = run_dir(spark, "weather_payload_load") + "/weather"
    observations = weather_observations(spark, root)
    store.write_partitioned(observations, path, cluster_by=["region"])
    return store.read_written(spark, path, observations.schema)


_OBS = """(SELECT payload_id, timestamp AS time, r.name AS region, r.temp_c AS temp_c, r.wind_kph AS wind_kph
   FROM (SELECT payload_id, timestamp, unnest(regions) AS r FROM weather_payloads))"""

WEATHER_PAYLOAD_LOAD_SQL = f"SELECT * FROM {_OBS}"


def latest_regional_weather(spark: SparkSession, root: str) -> DataFrame:
    """The newest weather observation per region name."""
    return weather.latest_regional_weather(weather_observations(spark, root))


LATEST_REGIONAL_WEATHER_SQL = f"""
SELECT region, time, payload_id, temp_c, wind_kph FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY time DESC, payload_id DESC) AS rn FROM {_OBS}) WHERE rn = 1
"""


def weather_asof_demand(spark: SparkSession, root: str) -> DataFrame:
    """Demand rows with the region's latest weather within six hours before them."""
    (d,) = _tables(spark, root, "power_demand")
    return weather.attach_weather(d, weather_observations(spark, root))


WEATHER_ASOF_DEMAND_SQL = f"""
WITH o AS (SELECT * FROM {_OBS} WHERE region IS NOT NULL)
SELECT d.time, d.region, d.demand_mw, d.temperature_c, d.forecast_demand_mw,
       w.time AS weather_time, w.temp_c, w.wind_kph
FROM power_demand d LEFT JOIN LATERAL (
  SELECT o.time, o.temp_c, o.wind_kph FROM o
  WHERE o.region = d.region AND o.time <= d.time AND o.time >= d.time - INTERVAL 6 hour
  ORDER BY o.time DESC, o.payload_id DESC LIMIT 1) w ON true
"""

# ----------------------------------------------------------------------------- raw loads


def readings_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings that break not-null or width constraints, with every reason."""
    (r,) = _tables(spark, root, "sensor_readings")
    return quality.conform(r)[1]


READINGS_REJECT_REPORT_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN time IS NULL THEN 'time_null' END, CASE WHEN sensor_id IS NULL THEN 'sensor_id_null' END,
      CASE WHEN reading_type IS NULL THEN 'reading_type_null' END,
      CASE WHEN length(sensor_id) > 50 THEN 'sensor_id_too_long' END,
      CASE WHEN length(location) > 100 THEN 'location_too_long' END,
      CASE WHEN length(reading_type) > 50 THEN 'reading_type_too_long' END,
      CASE WHEN length(unit) > 20 THEN 'unit_too_long' END], lambda x: x IS NOT NULL) AS reasons
  FROM sensor_readings) WHERE len(reasons) > 0
"""


def wind_output_by_speed(spark: SparkSession, root: str) -> DataFrame:
    """Wind power curve per station and band of wind speed, next to that of all other wind stations."""
    g, s = _tables(spark, root, "power_generation", "grid_stations")
    return energy.wind_output_by_speed(g, s, weather_observations(spark, root))


WIND_OUTPUT_BY_SPEED_SQL = f"""
WITH s AS (SELECT station_id, region, capacity_mw FROM grid_stations
           WHERE lower(trim(station_type)) = 'wind' AND capacity_mw > 0 AND region IS NOT NULL),
o AS (SELECT * FROM {_OBS} WHERE region IS NOT NULL),
x AS (SELECT g.station_id, floor(w.wind_kph / 10) * 10 AS band_kph, g.generation_mw / s.capacity_mw AS share
      FROM power_generation g JOIN s USING (station_id) JOIN LATERAL (
        SELECT o.wind_kph FROM o WHERE o.region = s.region AND o.time <= g.time AND o.time >= g.time - INTERVAL 6 hour
        ORDER BY o.time DESC, o.payload_id DESC, o.wind_kph DESC NULLS LAST LIMIT 1) w ON true
      WHERE NOT isnan(g.generation_mw) AND NOT isnan(w.wind_kph)),
k AS (SELECT DISTINCT station_id, band_kph FROM x)
SELECT k.station_id, k.band_kph, (count(*) FILTER (WHERE x.station_id = k.station_id))::BIGINT AS samples,
       avg(share) FILTER (WHERE x.station_id = k.station_id) AS station_share,
       avg(share) FILTER (WHERE x.station_id <> k.station_id) AS peer_share
FROM k JOIN x USING (band_kph) GROUP BY 1, 2
"""


def readings_conform_load(spark: SparkSession, root: str) -> DataFrame:
    """Load raw readings into the date-partitioned table; rejects go to a quarantine folder."""
    (r,) = _tables(spark, root, "sensor_readings")
    base = run_dir(spark, "readings_conform_load")
    ok, bad = quality.conform(r)
    bad.write.mode("append").parquet(base + "/quarantine")
    store.write_partitioned(ok, base + "/sensor_readings", cluster_by=["sensor_id"])
    return store.read_written(spark, base + "/sensor_readings", store.with_event_date(ok).schema)


READINGS_CONFORM_LOAD_SQL = """
SELECT *, CAST(time AS DATE) AS event_date FROM sensor_readings
WHERE time IS NOT NULL AND sensor_id IS NOT NULL AND reading_type IS NOT NULL
  AND coalesce(length(sensor_id) <= 50, true) AND coalesce(length(location) <= 100, true)
  AND coalesce(length(reading_type) <= 50, true) AND coalesce(length(unit) <= 20, true)
"""
