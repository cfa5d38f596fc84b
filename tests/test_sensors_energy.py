import math

import pytest
from compare import assert_same, duckdb_rows

from gridflux.plans import energy, sensors

CASES = [
    (sensors.hourly_station_stats, sensors.HOURLY_STATION_STATS_SQL),
    (sensors.reading_range_check, sensors.READING_RANGE_CHECK_SQL),
    (sensors.anomaly_rate_daily, sensors.ANOMALY_RATE_DAILY_SQL),
    (sensors.station_enrichment, sensors.STATION_ENRICHMENT_SQL),
    (sensors.silent_sensors, sensors.SILENT_SENSORS_SQL),
    (sensors.latest_per_sensor, sensors.LATEST_PER_SENSOR_SQL),
    (sensors.latest_readings, sensors.LATEST_READINGS_SQL),
    (sensors.sensor_completeness_daily, sensors.SENSOR_COMPLETENESS_DAILY_SQL),
    (sensors.duplicate_reading_report, sensors.DUPLICATE_READING_REPORT_SQL),
    (sensors.feed_gap_report, sensors.FEED_GAP_REPORT_SQL),
    (sensors.control_chart_flags, sensors.CONTROL_CHART_FLAGS_SQL),
    (sensors.trend_runs, sensors.TREND_RUNS_SQL),
    (sensors.frequency_excursion_events, sensors.FREQUENCY_EXCURSION_EVENTS_SQL),
    (sensors.gap_interpolation, sensors.GAP_INTERPOLATION_SQL),
    (sensors.reading_feature_pivot, sensors.READING_FEATURE_PIVOT_SQL),
    (sensors.equipment_health_scores, sensors.EQUIPMENT_HEALTH_SCORES_SQL),
    (sensors.validated_readings, sensors.VALIDATED_READINGS_SQL),
    (sensors.orphan_station_references, sensors.ORPHAN_STATION_REFERENCES_SQL),
    (energy.generation_mix, energy.GENERATION_MIX_SQL),
    (energy.carbon_intensity, energy.CARBON_INTENSITY_SQL),
    (energy.capacity_factor_stats, energy.CAPACITY_FACTOR_STATS_SQL),
    (energy.capacity_breaches, energy.CAPACITY_BREACHES_SQL),
    (energy.daily_station_energy, energy.DAILY_STATION_ENERGY_SQL),
    (energy.renewable_share, energy.RENEWABLE_SHARE_SQL),
    (energy.top_emitting_stations, energy.TOP_EMITTING_STATIONS_SQL),
    (energy.ramp_rate_extremes, energy.RAMP_RATE_EXTREMES_SQL),
    (energy.emissions_backfill, energy.EMISSIONS_BACKFILL_SQL),
    (energy.demand_vs_generation, energy.DEMAND_VS_GENERATION_SQL),
    (energy.demand_profile, energy.DEMAND_PROFILE_SQL),
    (energy.forecast_error, energy.FORECAST_ERROR_SQL),
    (energy.peak_demand_top_days, energy.PEAK_DEMAND_TOP_DAYS_SQL),
    (energy.load_duration_curve, energy.LOAD_DURATION_CURVE_SQL),
    (energy.temperature_demand_sensitivity, energy.TEMPERATURE_DEMAND_SENSITIVITY_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001, rel=1e-7)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd, rel=1e-7)


def test_distinct_sensor_estimate_within_error(spark, sf001):
    got = {r["hour"]: r for r in sensors.distinct_active_sensors_hourly(spark, sf001).collect()}
    _, exact = duckdb_rows(
        "SELECT date_trunc('hour', time), count(*), count(DISTINCT sensor_id) FROM sensor_readings GROUP BY 1", sf001
    )
    assert len(got) == len(exact)
    for hour, n, d in exact:
        row = got[hour.replace(tzinfo=None)]
        assert row["readings"] == n
        assert abs(row["approx_sensors"] - d) <= math.ceil(0.05 * d)


def test_quantiles_within_rank_error(spark, sf001):
    rows = sensors.reading_quantiles_daily(spark, sf001).collect()
    _, values = duckdb_rows(
        "SELECT sensor_id, CAST(time AS DATE), list(value ORDER BY value) FROM sensor_readings "
        "WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2", sf001
    )
    by_key = {(s, d): v for s, d, v in values}
    assert len(rows) == len(by_key)
    for r in rows:
        vals = by_key[(r["sensor_id"], r["day"])]
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
