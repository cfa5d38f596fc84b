"""Jobs over sensor readings joined with specs and the station registry."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.functions.grid import station_of
from gridflux.operators import quality, sensors
from gridflux.session import run_dir, use_utc
from gridflux.sources import store
from gridflux.sources.tables import scan_table

UTC = timezone.utc
SILENT_AS_OF = datetime(2024, 1, 28, 12, tzinfo=UTC)
STATUS_AS_OF = datetime(2024, 1, 29, tzinfo=UTC)

# SQL fragments shared by the SQL statements below.
STATION_SQL = "CASE WHEN contains(sensor_id, '-') THEN regexp_extract(sensor_id, '^(.*)-', 1) ELSE sensor_id END"
NTYPE_SQL = r"lower(regexp_replace(reading_type, '^\s+|\s+$', '', 'g'))"
NUMERIC_SQL = "value IS NOT NULL AND NOT isnan(value)"


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [scan_table(spark, root, n) for n in names]


def hourly_station_stats(spark: SparkSession, root: str) -> DataFrame:
    """Hourly statistics per real station and normalised reading type."""
    (r,) = _tables(spark, root, "sensor_readings")
    return sensors.hourly_station_stats(r)


HOURLY_STATION_STATS_SQL = f"""
SELECT date_trunc('hour', time) AS hour, {STATION_SQL} AS station_id, {NTYPE_SQL} AS reading_type,
       avg(v) AS avg_value, min(v) AS min_value, max(v) AS max_value, stddev_samp(v) AS stddev_value,
       count(*)::BIGINT AS reading_count, (count(*) FILTER (WHERE quality_flag > 0))::BIGINT AS flagged_count
FROM (SELECT *, CASE WHEN NOT isnan(value) THEN value END AS v FROM sensor_readings)
GROUP BY 1, 2, 3
"""


def reading_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's deviation from its rated base and whether it leaves the band."""
    r, s = _tables(spark, root, "sensor_readings", "reading_specs")
    return sensors.reading_range_check(r, s)


_MATCHED = f"""(SELECT r.*, s.reading_type AS spec_type, s.base::DOUBLE AS base,
        (s.base - s.tolerance)::DOUBLE AS lo, (s.base + s.tolerance)::DOUBLE AS hi,
        (s.base + s.tolerance / 2)::DOUBLE AS hot
   FROM sensor_readings r LEFT JOIN reading_specs s ON {NTYPE_SQL.replace('reading_type', 'r.reading_type')} = s.reading_type)"""

_OOR_SQL = "CASE WHEN value IS NOT NULL AND spec_type IS NOT NULL THEN value < lo OR value > hi END"

READING_RANGE_CHECK_SQL = f"""
SELECT time, sensor_id, reading_type, value, quality_flag,
       CASE WHEN value IS NOT NULL AND spec_type IS NOT NULL THEN value - base END AS deviation,
       {_OOR_SQL} AS out_of_range
FROM {_MATCHED}
"""


def anomaly_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of flagged or out-of-range readings per station."""
    r, s = _tables(spark, root, "sensor_readings", "reading_specs")
    return sensors.anomaly_rate_daily(r, s)


ANOMALY_RATE_DAILY_SQL = f"""
SELECT station_id, day, readings, flagged, out_of_range, anomalous, anomalous / readings AS rate FROM (
  SELECT {STATION_SQL} AS station_id, CAST(time AS DATE) AS day, count(*)::BIGINT AS readings,
         (count(*) FILTER (WHERE quality_flag > 0))::BIGINT AS flagged,
         (count(*) FILTER (WHERE oor))::BIGINT AS out_of_range,
         (count(*) FILTER (WHERE quality_flag > 0 OR oor))::BIGINT AS anomalous
  FROM (SELECT *, {_OOR_SQL} AS oor FROM {_MATCHED}) GROUP BY 1, 2)
"""


def station_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its station's registry attributes."""
    r, st = _tables(spark, root, "sensor_readings", "grid_stations")
    return sensors.station_enrichment(r, st)


STATION_ENRICHMENT_SQL = f"""
SELECT r.*, g.station_name, g.station_type, g.capacity_mw, g.region
FROM (SELECT *, {STATION_SQL} AS station_id FROM sensor_readings) r
LEFT JOIN grid_stations g USING (station_id)
"""


def silent_sensors(spark: SparkSession, root: str, as_of: datetime = SILENT_AS_OF, lookback: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Expected station sensors that sent nothing in the 30 minutes before ``as_of``."""
    r, st, s = _tables(spark, root, "sensor_readings", "grid_stations", "reading_specs")
    return sensors.silent_sensors(r, st, s, as_of, lookback)


SILENT_SENSORS_SQL = """
SELECT e.station_id, e.reading_type, e.sensor_id FROM (
  SELECT g.station_id, s.reading_type, g.station_id || '-' || upper(s.reading_type) AS sensor_id
  FROM (SELECT DISTINCT station_id FROM grid_stations) g, reading_specs s) e
WHERE NOT EXISTS (SELECT 1 FROM sensor_readings r WHERE r.sensor_id = e.sensor_id
                  AND r.time > TIMESTAMPTZ '2024-01-28 11:30:00+00' AND r.time <= TIMESTAMPTZ '2024-01-28 12:00:00+00')
"""


def latest_per_sensor(spark: SparkSession, root: str, as_of: datetime = STATUS_AS_OF) -> DataFrame:
    """Current status: each sensor's newest reading at or before ``as_of``."""
    (r,) = _tables(spark, root, "sensor_readings")
    return sensors.latest_per_sensor(r, as_of)


LATEST_PER_SENSOR_SQL = """
SELECT sensor_id, time, reading_type, value, quality_flag FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id
           ORDER BY time DESC, value DESC NULLS LAST, quality_flag DESC NULLS LAST) AS rn
  FROM sensor_readings WHERE time <= TIMESTAMPTZ '2024-01-29 00:00:00+00') WHERE rn = 1
"""


def latest_readings(spark: SparkSession, root: str, as_of: datetime = STATUS_AS_OF, n: int = 3) -> DataFrame:
    """Short status history: the newest ``n`` readings of every sensor at or before ``as_of``."""
    (r,) = _tables(spark, root, "sensor_readings")
    return sensors.latest_per_key(r, "sensor_id", n, as_of).select(
        "sensor_id", F.col("rank").cast("int").alias("rank"), "time", "reading_type", "value", "quality_flag"
    )


LATEST_READINGS_SQL = """
SELECT sensor_id, rank, time, reading_type, value, quality_flag FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id
           ORDER BY time DESC, value DESC NULLS LAST, quality_flag DESC NULLS LAST)::INTEGER AS rank
  FROM sensor_readings WHERE time <= TIMESTAMPTZ '2024-01-29 00:00:00+00') WHERE rank <= 3
"""


def sensor_completeness_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's 96 quarter-hour slots in which a sensor reported."""
    (r,) = _tables(spark, root, "sensor_readings")
    return sensors.sensor_completeness_daily(r)


SENSOR_COMPLETENESS_DAILY_SQL = """
SELECT sensor_id, CAST(time AS DATE) AS day, count(*)::BIGINT AS rows,
       count(DISTINCT time_bucket(INTERVAL 15 minute, time))::INTEGER AS present_slots,
       count(DISTINCT time_bucket(INTERVAL 15 minute, time)) / 96.0 AS completeness
FROM sensor_readings GROUP BY 1, 2
"""


def duplicate_reading_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats and conflicting instants per sensor."""
    (r,) = _tables(spark, root, "sensor_readings")
    return sensors.duplicate_reading_report(r)


DUPLICATE_READING_REPORT_SQL = """
WITH v AS (SELECT time, sensor_id, location, reading_type, value, unit, quality_flag, count(*) AS n
           FROM sensor_readings GROUP BY ALL),
k AS (SELECT sensor_id, time, sum(n) AS rows, count(*) AS variants FROM v GROUP BY ALL)
SELECT sensor_id, sum(rows)::BIGINT AS rows, (sum(rows) - sum(variants))::BIGINT AS exact_repeats,
       (count(*) FILTER (WHERE variants >= 2))::BIGINT AS conflicting_keys
FROM k GROUP BY sensor_id HAVING sum(rows) - sum(variants) > 0 OR count(*) FILTER (WHERE variants >= 2) > 0
"""


def distinct_active_sensors_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly row counts and a HyperLogLog estimate of reporting sensors."""
    (r,) = _tables(spark, root, "sensor_readings")
    return sensors.distinct_active_sensors_hourly(r)


def reading_quantiles_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily 5th, 50th and 95th percentiles per sensor."""
    (r,) = _tables(spark, root, "sensor_readings")
    return sensors.reading_quantiles_daily(r)


def feed_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Silences longer than an hour in each sensor's feed."""
    (r,) = _tables(spark, root, "sensor_readings")
    return sensors.feed_gap_report(r)


FEED_GAP_REPORT_SQL = """
WITH t AS (SELECT DISTINCT sensor_id, time FROM sensor_readings),
l AS (SELECT sensor_id, lag(time) OVER (PARTITION BY sensor_id ORDER BY time) AS gap_start, time AS gap_end FROM t)
SELECT sensor_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start))::DOUBLE / 60000000 AS gap_minutes
FROM l WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 1 hour
"""


def control_chart_flags(spark: SparkSession, root: str) -> DataFrame:
    """Readings far from the mean of the sensor's previous 20 readings."""
    (r,) = _tables(spark, root, "sensor_readings")
    return sensors.control_chart(r)


CONTROL_CHART_FLAGS_SQL = f"""
WITH w AS (
  SELECT sensor_id, time, value, count(value) OVER p AS c,
         CASE WHEN min(value) OVER p = max(value) OVER p THEN min(value) OVER p ELSE avg(value) OVER p END AS m,
         CASE WHEN min(value) OVER p = max(value) OVER p THEN 0 ELSE stddev_samp(value) OVER p END AS s
  FROM sensor_readings WHERE {NUMERIC_SQL}
  WINDOW p AS (PARTITION BY sensor_id ORDER BY time, value ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT sensor_id, time, value, CASE WHEN c >= 20 THEN m END AS mean_prev, CASE WHEN c >= 20 THEN s END AS sd_prev,
       CASE WHEN c >= 20 THEN abs(value - m) > 3 * s END AS out_of_control
FROM w
"""


def anomaly_detector_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of both anomaly detectors against the sensors' own flags."""
    r, s = _tables(spark, root, "sensor_readings", "reading_specs")
    return sensors.detector_scorecard(r, s)


ANOMALY_DETECTOR_SCORECARD_SQL = f"""
WITH r AS (SELECT sensor_id, time, min({NTYPE_SQL}) AS reading_type, bool_or(coalesce(quality_flag > 0, false)) AS flagged
           FROM sensor_readings GROUP BY 1, 2),
v AS (SELECT 'range' AS detector, sensor_id, time, bool_or({_OOR_SQL}) AS verdict FROM {_MATCHED} GROUP BY 2, 3
      UNION ALL
      SELECT 'control_chart', sensor_id, time, bool_or(out_of_control) FROM ({CONTROL_CHART_FLAGS_SQL}) GROUP BY 2, 3),
c AS (SELECT detector, reading_type, count(*)::BIGINT AS judged, (count(*) FILTER (WHERE flagged))::BIGINT AS flagged,
             (count(*) FILTER (WHERE verdict))::BIGINT AS detected, (count(*) FILTER (WHERE verdict AND flagged))::BIGINT AS hits
      FROM r JOIN v USING (sensor_id, time) WHERE verdict IS NOT NULL GROUP BY 1, 2)
SELECT *, hits / nullif(detected, 0) AS precision, hits / nullif(flagged, 0) AS recall FROM c
"""


def trend_runs(spark: SparkSession, root: str) -> DataFrame:
    """Rising, falling and flat runs of at least four readings per sensor."""
    (r,) = _tables(spark, root, "sensor_readings")
    return sensors.trend_runs(r)


TREND_RUNS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM sensor_readings WHERE {NUMERIC_SQL}),
o AS (SELECT sensor_id, time, value, row_number() OVER (PARTITION BY sensor_id ORDER BY time, value) AS rn FROM e),
s AS (SELECT sensor_id, time, rn, lag(time) OVER w AS pt, lag(value) OVER w AS pv, value FROM o
      WINDOW w AS (PARTITION BY sensor_id ORDER BY rn)),
d AS (SELECT *, CASE WHEN value > pv THEN 'rising' WHEN value < pv THEN 'falling' ELSE 'flat' END AS dir
      FROM s WHERE pv IS NOT NULL),
b AS (SELECT *, CASE WHEN lag(dir) OVER (PARTITION BY sensor_id ORDER BY rn) IS DISTINCT FROM dir THEN 1 ELSE 0 END AS st
      FROM d),
r AS (SELECT *, sum(st) OVER (PARTITION BY sensor_id ORDER BY rn) AS run FROM b)
SELECT sensor_id, any_value(dir) AS direction, min(pt) AS start_time, max(time) AS end_time,
       (count(*) + 1)::BIGINT AS length
FROM r GROUP BY sensor_id, run HAVING count(*) + 1 >= 4
"""


def frequency_excursion_events(spark: SparkSession, root: str) -> DataFrame:
    """Runs of at least three consecutive out-of-band frequency readings."""
    r, s = _tables(spark, root, "sensor_readings", "reading_specs")
    return sensors.frequency_excursions(r, s)


FREQUENCY_EXCURSION_EVENTS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM sensor_readings WHERE {NTYPE_SQL} = 'frequency' AND {NUMERIC_SQL}),
m AS (SELECT e.sensor_id, e.time, e.value, abs(e.value - s.base::DOUBLE) AS dev,
             e.value < (s.base - s.tolerance)::DOUBLE OR e.value > (s.base + s.tolerance)::DOUBLE AS oob
      FROM e JOIN reading_specs s ON s.reading_type = 'frequency'),
o AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY time, value) AS rn FROM m),
g AS (SELECT *, rn - row_number() OVER (PARTITION BY sensor_id, oob ORDER BY rn) AS grp FROM o)
SELECT sensor_id, min(time) AS start_time, max(time) AS end_time, count(*)::BIGINT AS readings, max(dev) AS max_abs_dev
FROM g WHERE oob GROUP BY sensor_id, grp HAVING count(*) >= 3
"""


def gap_interpolation(spark: SparkSession, root: str) -> DataFrame:
    """Regular 5-minute series with short gaps filled, written as a table and read back."""
    (r,) = _tables(spark, root, "sensor_readings")
    path = run_dir(spark, "gap_interpolation") + "/interpolated_readings"
    series = sensors.gap_interpolation(r)
    store.write_partitioned(series, path, time_col="bucket", cluster_by=["sensor_id"], newest_first=False)
    return store.read_written(spark, path, series.schema)


GAP_INTERPOLATION_SQL = f"""
WITH b AS (SELECT sensor_id, time_bucket(INTERVAL 5 minute, time) AS bucket, avg(value) AS value
           FROM sensor_readings WHERE {NUMERIC_SQL} GROUP BY 1, 2),
p AS (SELECT *, lag(bucket) OVER w AS b0, lag(value) OVER w AS v0 FROM b WINDOW w AS (PARTITION BY sensor_id ORDER BY bucket)),
f AS (SELECT sensor_id, unnest(generate_series(b0 + INTERVAL 5 minute, bucket - INTERVAL 5 minute, INTERVAL 5 minute)) AS ts,
             b0, v0, bucket AS b1, value AS v1
      FROM p WHERE b0 IS NOT NULL AND bucket - b0 > INTERVAL 5 minute AND bucket - b0 <= INTERVAL 30 minute)
SELECT sensor_id, bucket, value, false AS filled FROM b
UNION ALL
SELECT sensor_id, ts, v0 + (v1 - v0) * (epoch_us(ts) - epoch_us(b0))::DOUBLE / (epoch_us(b1) - epoch_us(b0))::DOUBLE, true
FROM f
"""


def reading_feature_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per station and 15-minute interval, the mean of each rated type as a column."""
    r, s = _tables(spark, root, "sensor_readings", "reading_specs")
    return sensors.reading_feature_pivot(r, s)


READING_FEATURE_PIVOT_SQL = f"""
SELECT station_id, bucket,
       avg(value) FILTER (WHERE t = 'voltage') AS voltage, avg(value) FILTER (WHERE t = 'current') AS current,
       avg(value) FILTER (WHERE t = 'frequency') AS frequency,
       avg(value) FILTER (WHERE t = 'power_factor') AS power_factor,
       avg(value) FILTER (WHERE t = 'temperature') AS temperature
FROM (SELECT {STATION_SQL} AS station_id, time_bucket(INTERVAL 15 minute, time) AS bucket, {NTYPE_SQL} AS t, value
      FROM sensor_readings WHERE {NUMERIC_SQL}) x
WHERE t IN (SELECT reading_type FROM reading_specs)
GROUP BY 1, 2
"""


def equipment_health_table(spark: SparkSession, root: str) -> DataFrame:
    """The daily health index per station (not stored)."""
    r, s = _tables(spark, root, "sensor_readings", "reading_specs")
    return sensors.equipment_health(r, s)


def equipment_health_scores(spark: SparkSession, root: str) -> DataFrame:
    """Daily health index per station, written as a table and read back."""
    path = run_dir(spark, "equipment_health_scores") + "/equipment_health"
    health = equipment_health_table(spark, root)
    health.write.partitionBy("day").parquet(path)
    return store.read_written(spark, path, health.schema)


EQUIPMENT_HEALTH_SQL = f"""
SELECT station_id, day, oor_share, flag_share, hot_share,
       100 - 50 * oor_share - 30 * flag_share - 20 * hot_share AS health FROM (
  SELECT {STATION_SQL} AS station_id, CAST(time AS DATE) AS day,
         coalesce(count(*) FILTER (WHERE m AND oor) / nullif(count(*) FILTER (WHERE m), 0), 0) AS oor_share,
         coalesce(count(*) FILTER (WHERE quality_flag > 0) / count(*), 0) AS flag_share,
         coalesce(count(*) FILTER (WHERE m AND spec_type = 'temperature' AND value > hot)
                  / nullif(count(*) FILTER (WHERE m AND spec_type = 'temperature'), 0), 0) AS hot_share
  FROM (SELECT *, value IS NOT NULL AND spec_type IS NOT NULL AS m, value < lo OR value > hi AS oor FROM {_MATCHED})
  GROUP BY 1, 2)
"""

EQUIPMENT_HEALTH_SCORES_SQL = EQUIPMENT_HEALTH_SQL


def validated_readings(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned readings, written partitioned by UTC date and read back."""
    r, s = _tables(spark, root, "sensor_readings", "reading_specs")
    path = run_dir(spark, "validated_readings") + "/validated_readings"
    clean = sensors.validated_readings(r, s, quality.conforms())
    store.write_partitioned(clean, path, cluster_by=["sensor_id"])
    return store.read_written(spark, path, clean.schema)


VALIDATED_READINGS_SQL = f"""
SELECT time, sensor_id, location, reading_type, value, unit, quality_flag FROM (
  SELECT time, sensor_id, location, spec_type AS reading_type, value, unit, quality_flag,
         row_number() OVER (PARTITION BY sensor_id, time ORDER BY value, quality_flag NULLS FIRST, location NULLS FIRST, unit NULLS FIRST) AS rn
  FROM {_MATCHED}
  WHERE time IS NOT NULL AND sensor_id IS NOT NULL AND reading_type IS NOT NULL
    AND coalesce(length(sensor_id) <= 50, true) AND coalesce(length(location) <= 100, true)
    AND coalesce(length(reading_type) <= 50, true) AND coalesce(length(unit) <= 20, true)
    AND (quality_flag IS NULL OR quality_flag <= 0)
    AND value IS NOT NULL AND spec_type IS NOT NULL AND NOT (value < lo OR value > hi))
WHERE rn = 1
"""


def orphan_station_references(spark: SparkSession, root: str) -> DataFrame:
    """Station ids used by other tables that the registry lacks, per source."""
    r, g, o, c, st = _tables(
        spark, root, "sensor_readings", "power_generation", "outage_records", "generation_costs", "grid_stations"
    )
    return quality.orphan_station_references(
        {
            "sensor_readings": r.select(station_of("sensor_id").alias("station_id")),
            "power_generation": g.select("station_id"),
            "outage_records": o.select("station_id"),
            "generation_costs": c.select("station_id"),
        },
        st,
    )


ORPHAN_STATION_REFERENCES_SQL = f"""
WITH u AS (
  SELECT 'sensor_readings' AS source, {STATION_SQL} AS station_id FROM sensor_readings
  UNION ALL SELECT 'power_generation', station_id FROM power_generation
  UNION ALL SELECT 'outage_records', station_id FROM outage_records
  UNION ALL SELECT 'generation_costs', station_id FROM generation_costs)
SELECT source, station_id, count(*)::BIGINT AS rows FROM u
WHERE station_id IS NULL OR station_id NOT IN (SELECT station_id FROM grid_stations)
GROUP BY 1, 2
"""
