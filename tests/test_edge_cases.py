"""Expected rows written by hand for inputs that the given tables lack."""

import math
from datetime import datetime, timedelta, timezone

from gridflux.operators import energy, sensors
from gridflux.plans import messages as message_jobs
from gridflux.sources.tables import SCHEMAS
from gridflux.streaming import jobs

START = datetime(2024, 1, 5, tzinfo=timezone.utc)


def test_missing_output_has_no_estimated_emissions(spark):
    rows = [(START + timedelta(hours=i), "S", mw, None, "gas", None) for i, mw in enumerate([10.0, None, -5.0, 10.0])]
    generation = spark.createDataFrame(rows, SCHEMAS["power_generation"])
    factors = spark.createDataFrame([("gas", 0.5)], SCHEMAS["emission_factors"])
    got = energy.emissions_backfill(generation, factors).orderBy("time").collect()
    assert [(r.emissions_tons, r.estimated) for r in got] == [(None, None), (None, None), (0.0, True), (5.0, True)]


def test_constant_series_is_in_control(spark):
    rows = [(START + timedelta(minutes=i), "S", None, "power_factor", 0.95, None, 0) for i in range(30)]
    got = sensors.control_chart(spark.createDataFrame(rows, SCHEMAS["sensor_readings"])).orderBy("time").collect()
    assert [r.out_of_control for r in got] == [None] * 20 + [False] * 10


def test_nan_alert_round_trip(spark):
    alerts = spark.createDataFrame(
        [("A", START, "flagged", math.nan), ("B", START, "flagged", None), ("C", START, "both", 2.5)],
        "sensor_id string, time timestamp, reason string, value double",
    )
    got = {r.sensor_id: r.value for r in jobs.decode_alerts(jobs.alert_messages(alerts)).collect()}
    assert math.isnan(got["A"]) and got["B"] is None and got["C"] == 2.5


def test_alerts_one_gap_apart_are_two_episodes(spark, tmp_path, sf0001):
    minutes = [0, 5, 6, 10.99]
    rows = [(START + timedelta(minutes=m), "S-VOLTAGE", None, "voltage", 230.0, "kV", 1) for m in minutes]
    spark.createDataFrame(rows, SCHEMAS["sensor_readings"]).write.parquet(f"{tmp_path}/sensor_readings.parquet")
    specs = spark.read.parquet(f"{sf0001}/reading_specs.parquet")
    specs.write.parquet(f"{tmp_path}/reading_specs.parquet")
    jobs.write_end_of_stream(spark, f"{tmp_path}/control", START + timedelta(days=2))
    out = f"{tmp_path}/episodes"
    jobs.run_alert_episodes(spark, str(tmp_path), out, f"{tmp_path}/control", f"{tmp_path}/late", f"{tmp_path}/marks")
    assert [r.alert_count for r in spark.read.parquet(out).collect()] == [3]


def test_retention_with_everything_expired(spark, sf0001):
    later = datetime(2030, 1, 1, tzinfo=timezone.utc)
    kept = message_jobs.retention_sweep(spark, sf0001, later)
    assert kept.where("topic in ('grid.sensor.readings', 'grid.power.generation')").count() == 0
