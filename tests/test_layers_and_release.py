"""Layered tables, forecast release, local profiles, wind curves, detector scores and balanced reads."""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from zoneinfo import ZoneInfo, available_timezones

import pytest
from compare import assert_same

from gridflux.models import release
from gridflux.operators import energy, sensors
from gridflux.plans import energy as energy_jobs
from gridflux.plans import forecasts, grid, layers
from gridflux.plans import sensors as sensor_jobs
from gridflux.sources import builds
from gridflux.sources.tables import SCHEMAS, scan_table

UTC = timezone.utc
START = datetime(2024, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)

CASES = [
    (layers.layered_tables_build, layers.LAYERED_TABLES_BUILD_SQL),
    (forecasts.demand_forecast_release, forecasts.DEMAND_FORECAST_RELEASE_SQL),
    (energy_jobs.demand_profile_local, energy_jobs.DEMAND_PROFILE_LOCAL_SQL),
    (grid.wind_output_by_speed, grid.WIND_OUTPUT_BY_SPEED_SQL),
    (sensor_jobs.anomaly_detector_scorecard, sensor_jobs.ANOMALY_DETECTOR_SCORECARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_agrees_with_sql(spark, sf0001, odd, job, sql):
    for root in (sf0001, odd):
        assert_same(job(spark, root), sql, root, rel=1e-7)


def table(spark, name, rows):
    """Rows given as dicts, all other columns NULL."""
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows], SCHEMAS[name])


def test_second_build_replaces_the_tables(spark, sf0001, tmp_path):
    lake = str(tmp_path)
    first = sorted(map(tuple, layers.build_layers(spark, sf0001, lake).collect()))
    before = builds.current_build(spark, lake)
    # a build that died before its manifest is not seen
    spark.range(3).write.parquet(f"{lake}/v999999999999999-half/bronze/market_prices")
    assert builds.current_build(spark, lake) == before
    assert sorted(map(tuple, layers.build_layers(spark, sf0001, lake).collect())) == first
    stored = builds.read_layer_table(spark, lake, "bronze", "market_prices")
    assert stored.count() == scan_table(spark, sf0001, "market_prices").count()


def test_release_picks_the_least_error(spark):
    # Demand repeats every week but for a level that jumps each hour: last week's value is exact.
    rows = [
        {"time": START + i * HOUR, "region": "a", "demand_mw": float((i % 168) * 37 % 101)} for i in range(24 * 22)
    ]
    rows.append({"time": START, "region": "b", "demand_mw": float("nan")})
    origins = [START + timedelta(days=day) for day in (15, 16)]
    said = release.all_forecasts(spark, table(spark, "power_demand", rows), "region", "demand_mw", origins)
    errors = release.method_errors(said)
    got = {(r["horizon"]): (r["method"], r["n"], r["mae"]) for r in release.released(said, errors).collect()}
    assert got == {"1h": ("last_week", 2, 0.0), "24h": ("last_week", 2, 0.0)}  # no actuals at 15 minutes or 7 days
    latest = {r["latest"] for r in said.where("horizon = '1h'").collect()}
    assert latest == {rows[24 * 15 - 1]["demand_mw"], rows[24 * 16 - 1]["demand_mw"]}


def test_every_zone_name_gives_its_local_hour(spark):
    names = sorted(available_timezones() - {"Factory", "ROC", "localtime"})  # none of these is known to Java
    summer = datetime(2024, 7, 1, 12, 40, tzinfo=UTC)
    stray = ["utc+3", " Europe/Berlin", "europe/berlin", "+05:30", None]  # no exact names
    zones = table(
        spark, "region_time_zones", [{"region": str(i), "time_zone": name} for i, name in enumerate([*names, *stray])]
    )
    demand = table(spark, "power_demand", [{"time": summer, "region": str(i), "demand_mw": 1.0} for i in range(len(names) + 6)])
    got = {int(r["region"]): (r["time_zone"], r["hour_of_day"]) for r in energy.demand_profile_local(demand, zones).collect()}
    assert all(got[i] == (name, summer.astimezone(ZoneInfo(name)).hour) for i, name in enumerate(names))
    assert {got[i] for i in range(len(names), len(names) + 6)} == {("UTC", 12)}


def test_scorecard_by_hand(spark):
    band = {"reading_type": "voltage", "unit": "kV", "base": Decimal(10), "tolerance": Decimal(1)}
    specs = table(spark, "reading_specs", [band])
    values = [(10.0, 0), (20.0, 1), (20.0, 0), (10.5, 2), (None, 1)]
    rows = [
        {"time": START + i * HOUR, "sensor_id": "a", "reading_type": " Voltage", "value": value, "quality_flag": flag}
        for i, (value, flag) in enumerate(values)
    ]
    got = sensors.detector_scorecard(table(spark, "sensor_readings", rows + rows[:2]), specs).collect()
    assert [tuple(r) for r in got] == [("range", "voltage", 4, 2, 2, 1, 0.5, 0.5)]


def test_wind_peers_are_all_other_stations(spark):
    rng = random.Random(7)
    stations = [
        {"station_id": f"s{i}", "station_type": " Wind ", "capacity_mw": 10.0 * (i + 1), "region": f"r{i % 3}"} for i in range(6)
    ]
    stations += [{"station_id": "h", "station_type": "hydro", "capacity_mw": 5.0, "region": "r0"}]
    winds = {(f"r{r}", h): rng.choice([3.0, 12.0, 19.9, 20.0, None]) for r in range(3) for h in range(0, 48, 4)}
    observed = [(1, START + h * HOUR, region, wind) for (region, h), wind in winds.items()]
    observations = spark.createDataFrame(observed, "payload_id long, time timestamp, region string, wind_kph double")
    samples = [(f"s{rng.randrange(6)}", rng.randrange(60), rng.uniform(-1, 10)) for _ in range(300)] + [("h", 1, 1.0)]
    generation = [{"time": START + h * HOUR, "station_id": s, "generation_mw": mw} for s, h, mw in samples]

    shares: dict = {}
    for station, hour, mw in samples:
        if station != "h":
            at = int(station[1:])
            wind = winds.get((f"r{at % 3}", hour // 4 * 4)) if hour < 48 else None
            if 48 <= hour <= 50:
                wind = winds[f"r{at % 3}", 44]  # up to six hours old
            if wind is not None:
                shares.setdefault((station, wind // 10 * 10), []).append(mw / (10.0 * (at + 1)))
    want = {}
    for (station, band), own in shares.items():
        peers = [x for (other, b), values in shares.items() if b == band and other != station for x in values]
        want[station, band] = (len(own), sum(own) / len(own), sum(peers) / len(peers) if peers else None)
    curve = energy.wind_output_by_speed(
        table(spark, "power_generation", generation), table(spark, "grid_stations", stations), observations
    )
    got = {(r["station_id"], r["band_kph"]): tuple(r)[2:] for r in curve.collect()}
    assert got.keys() == want.keys()
    assert all(got[key] == pytest.approx(want[key]) for key in want)
