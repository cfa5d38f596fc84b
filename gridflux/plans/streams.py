"""Streaming jobs run to completion over the landed tables; each returns its final table.

Every call works in a fresh folder below the work root (tables, quarantines,
checkpoints), processes everything that has landed (``availableNow``) and
reads back the result. Re-running a ``gridflux.streaming.jobs.run_*`` function
on the same folders resumes from its checkpoints instead.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.session import run_dir, use_utc
from gridflux.sources import messages, store
from gridflux.sources.tables import HOURLY_AGGREGATES, scan_table, table_path
from gridflux.streaming import checks, jobs

_PLACE = "source_partition int, source_offset long"
READINGS_LANDED = (
    "time timestamp, sensor_id string, location string, reading_type string, value double, unit string, "
    f"quality_flag int, station_id string, {_PLACE}"
)
GENERATION_LANDED = (
    "time timestamp, station_id string, generation_mw double, capacity_factor double, fuel_type string, "
    f"emissions_tons double, capacity_mw double, {_PLACE}"
)
DELIVERED = "topic string, value binary, partition int, offset long, timestamp timestamp"
MESSAGE = "topic string, key binary, value binary"
EPISODES = "sensor_id string, episode_start timestamp, episode_end timestamp, alert_count long"
STATUS = "sensor_id string, time timestamp, reading_type string, value double, quality_flag int"


def sensor_message_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream sensor messages into the date-partitioned readings table; return what landed."""
    use_utc(spark)
    base = run_dir(spark, "sensor_message_ingest")
    jobs.run_sensor_ingest(spark, table_path(root, "grid_messages"), base + "/sensor_readings", base + "/rejects", base + "/checkpoints")
    return store.read_written(spark, base + "/sensor_readings", READINGS_LANDED)


def generation_message_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream power messages into the generation table; return what landed."""
    use_utc(spark)
    base = run_dir(spark, "generation_message_ingest")
    jobs.run_generation_ingest(spark, table_path(root, "grid_messages"), base + "/power_generation", base + "/rejects", base + "/checkpoints")
    return store.read_written(spark, base + "/power_generation", GENERATION_LANDED)


def delivery_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stream broker records keeping one copy of each repeated message."""
    use_utc(spark)
    base = run_dir(spark, "delivery_dedup")
    jobs.run_delivery_dedup(spark, table_path(root, "grid_messages"), base + "/deduped", base + "/checkpoint")
    return store.read_written(spark, base + "/deduped", DELIVERED)


def stream_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Streaming hourly rollup with two hours of lateness, upserted per micro-batch."""
    use_utc(spark)
    base = run_dir(spark, "stream_hourly_rollup")
    table = base + "/hourly_aggregates"
    jobs.run_hourly_rollup(spark, root, table, base + "/quarantine", base + "/checkpoints")
    return store.read_written(spark, table, HOURLY_AGGREGATES)


def stream_sliding_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Streaming one-hour windows sliding every 15 minutes per sensor."""
    use_utc(spark)
    base = run_dir(spark, "stream_sliding_rollup")
    table = base + "/sliding_aggregates"
    jobs.run_sliding_rollup(spark, root, table, base + "/quarantine", base + "/checkpoints")
    return store.read_written(spark, table, jobs.SLIDING_SCHEMA)


def stream_reading_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Streaming alerts for flagged or out-of-range readings, published once per key."""
    use_utc(spark)
    base = run_dir(spark, "stream_reading_alerts")
    topic_dir = base + "/topic=" + "grid.alerts"
    jobs.run_reading_alerts(spark, root, topic_dir, base + "/quarantine", base + "/checkpoints")
    return jobs.decode_alerts(store.read_written(spark, topic_dir, MESSAGE))


def stream_alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Streaming alert episodes, each emitted once when it closes."""
    use_utc(spark)
    base = run_dir(spark, "stream_alert_episodes")
    control = base + "/control"
    # The feed is finite here: mark its end one day past the quarantine bound so every episode closes.
    jobs.write_end_of_stream(spark, control, jobs.FUTURE_AFTER + timedelta(days=1))
    jobs.run_alert_episodes(spark, root, base + "/episodes", control, base + "/quarantine", base + "/checkpoints")
    return store.read_written(spark, base + "/episodes", EPISODES)


def stream_sensor_status(spark: SparkSession, root: str) -> DataFrame:
    """Streaming current-status table: each sensor's newest reading."""
    use_utc(spark)
    base = run_dir(spark, "stream_sensor_status")
    table = base + "/sensor_status"
    jobs.run_sensor_status(spark, root, table, base + "/quarantine", base + "/checkpoints")
    current = store.read_current(spark, table)
    return spark.createDataFrame([], STATUS) if current is None else current.select("sensor_id", "time", "reading_type", "value", "quality_flag")


def stream_generation_balance(spark: SparkSession, root: str) -> DataFrame:
    """Streaming hourly balance of generation against demand."""
    use_utc(spark)
    base = run_dir(spark, "stream_generation_balance")
    balance = jobs.run_generation_balance(spark, root, base, base + "/checkpoints")
    out = store.read_written(spark, balance, jobs.BALANCE_SCHEMA)
    return out.where(F.col("demand_mw").isNotNull() | F.col("generation_mw").isNotNull())


def stream_generation_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish power output samples as messages, completed from the registry; what the topic then holds."""
    use_utc(spark)
    base = run_dir(spark, "stream_generation_publish")
    topic_dir = f"{base}/topic={messages.POWER_TOPIC}"
    stations = scan_table(spark, root, "grid_stations")
    jobs.run_generation_publish(spark, table_path(root, "power_generation"), stations, topic_dir, base + "/checkpoint")
    return messages.decode_power(store.read_written(spark, topic_dir, MESSAGE))


def stream_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Reading and anomaly counts of the last hour at every quarter hour, kept up to date with the stream."""
    use_utc(spark)
    base = run_dir(spark, "stream_quality_checks")
    readings = jobs.table_stream(spark, root, "sensor_readings")
    return checks.run_quality_checks(readings, base + "/quality_report", base + "/checkpoint", *CHECKED)


CHECKED = (datetime(2024, 1, 1, 0, 15, tzinfo=timezone.utc), datetime(2024, 1, 29, tzinfo=timezone.utc))


# Batch statements of the same results, for a stream that has seen every row on time.
_ON_TIME = "time <= TIMESTAMPTZ '2024-01-30 00:00:00+00'"

STREAM_HOURLY_ROLLUP_SQL = f"""
SELECT date_trunc('hour', time) AS hour, sensor_id, reading_type, avg(value) AS avg_value, min(value) AS min_value,
       max(value) AS max_value, count(*)::BIGINT AS reading_count
FROM sensor_readings WHERE {_ON_TIME} GROUP BY 1, 2, 3
"""

STREAM_SLIDING_ROLLUP_SQL = f"""
WITH w AS (SELECT time_bucket(INTERVAL 15 minute, time) - INTERVAL (k * 15) minute AS window_start, *
           FROM sensor_readings, range(4) AS t(k) WHERE {_ON_TIME})
SELECT window_start, window_start + INTERVAL 1 hour AS window_end, sensor_id, reading_type, avg(value) AS avg_value,
       min(value) AS min_value, max(value) AS max_value, count(*)::BIGINT AS reading_count
FROM w GROUP BY 1, 2, 3, 4
"""

STREAM_SENSOR_STATUS_SQL = f"""
SELECT sensor_id, time, reading_type, value, quality_flag FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id
           ORDER BY time DESC, value DESC NULLS LAST, quality_flag DESC NULLS LAST, reading_type DESC NULLS LAST) AS rn
  FROM sensor_readings WHERE {_ON_TIME}) WHERE rn = 1
"""

STREAM_GENERATION_BALANCE_SQL = f"""
WITH d AS (SELECT hour, sum(m) AS demand_mw FROM (
    SELECT date_trunc('hour', time) AS hour, region, avg(demand_mw) AS m FROM power_demand WHERE {_ON_TIME} GROUP BY 1, 2)
    GROUP BY 1),
g AS (SELECT hour, sum(m) AS generation_mw FROM (
    SELECT date_trunc('hour', time) AS hour, station_id, avg(generation_mw) AS m FROM power_generation
    WHERE {_ON_TIME} GROUP BY 1, 2) GROUP BY 1)
SELECT coalesce(d.hour, g.hour) AS hour, d.demand_mw, g.generation_mw, g.generation_mw - d.demand_mw AS surplus_mw
FROM d FULL OUTER JOIN g ON d.hour = g.hour
WHERE d.demand_mw IS NOT NULL OR g.generation_mw IS NOT NULL
"""

STREAM_ALERT_KEYS_SQL = f"""
SELECT DISTINCT r.sensor_id, r.time FROM sensor_readings r
LEFT JOIN reading_specs s ON lower(regexp_replace(r.reading_type, '^\\s+|\\s+$', '', 'g')) = s.reading_type
WHERE r.{_ON_TIME} AND (r.quality_flag > 0 OR (r.value IS NOT NULL AND s.reading_type IS NOT NULL
      AND (r.value < (s.base - s.tolerance)::DOUBLE OR r.value > (s.base + s.tolerance)::DOUBLE)))
"""

STREAM_ALERT_EPISODES_SQL = f"""
WITH a AS ({STREAM_ALERT_KEYS_SQL}),
g AS (SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w >= INTERVAL 5 minute THEN 1 ELSE 0 END AS st
      FROM a WINDOW w AS (PARTITION BY sensor_id ORDER BY time)),
e AS (SELECT *, sum(st) OVER (PARTITION BY sensor_id ORDER BY time) AS ep FROM g)
SELECT sensor_id, min(time) AS episode_start, max(time) AS episode_end, count(*)::BIGINT AS alert_count
FROM e GROUP BY sensor_id, ep HAVING count(*) >= 2
"""

STREAM_GENERATION_PUBLISH_SQL = """
SELECT g.time, g.station_id, s.station_name, s.station_type,
       CASE WHEN NOT isnan(g.generation_mw) THEN g.generation_mw END AS generation_mw,
       CASE WHEN NOT isnan(s.capacity_mw) THEN s.capacity_mw END AS capacity_mw,
       CASE WHEN NOT isnan(g.capacity_factor) THEN g.capacity_factor END AS capacity_factor
FROM power_generation g LEFT JOIN grid_stations s ON g.station_id = s.station_id
"""

STREAM_QUALITY_CHECKS_SQL = """
WITH i AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-01-01 00:15:00+00', TIMESTAMPTZ '2024-01-29 00:00:00+00',
                                         INTERVAL 15 minute)) AS as_of),
q AS (SELECT time_bucket(INTERVAL 15 minute, time - INTERVAL 1 microsecond) + INTERVAL 15 minute AS slot, count(*) AS n,
             count(*) FILTER (WHERE quality_flag > 0) AS bad FROM sensor_readings GROUP BY 1),
c AS (SELECT as_of, coalesce(sum(n), 0)::BIGINT AS n, coalesce(sum(bad), 0)::BIGINT AS bad
      FROM i LEFT JOIN q ON slot > as_of - INTERVAL 1 hour AND slot <= as_of GROUP BY 1)
SELECT as_of, 'check_0' AS "check", n AS value FROM c UNION ALL SELECT as_of, 'check_1', bad FROM c
"""
