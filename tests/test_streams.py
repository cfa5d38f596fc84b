from datetime import datetime, timezone
from decimal import Decimal

import pytest
from compare import assert_same, duckdb_rows

from gridflux.plans import streams
from gridflux.sources.tables import SCHEMAS

UTC = timezone.utc

CASES = [
    (streams.stream_hourly_rollup, streams.STREAM_HOURLY_ROLLUP_SQL),
    (streams.stream_sliding_rollup, streams.STREAM_SLIDING_ROLLUP_SQL),
    (streams.stream_sensor_status, streams.STREAM_SENSOR_STATUS_SQL),
    (streams.stream_generation_balance, streams.STREAM_GENERATION_BALANCE_SQL),
    (streams.stream_alert_episodes, streams.STREAM_ALERT_EPISODES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_stream_equals_batch(spark, sf0001, job, sql):
    assert_same(job(spark, sf0001), sql, sf0001, rel=1e-7)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_stream_equals_batch_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd, rel=1e-7)


def test_alerts_once_per_key(spark, odd):
    got = streams.stream_reading_alerts(spark, odd).collect()
    keys = [(r["sensor_id"], r["time"]) for r in got]
    assert len(keys) == len(set(keys))
    _, want = duckdb_rows(streams.STREAM_ALERT_KEYS_SQL, odd)
    assert set(keys) == {(s, t.astimezone(UTC).replace(tzinfo=None)) for s, t in want}
    assert {r["reason"] for r in got} <= {"flagged", "out_of_range", "both"}


def test_delivery_dedup_keeps_one_copy(spark, odd):
    got = streams.delivery_dedup(spark, odd).collect()
    keys = [(r["topic"], bytes(r["value"])) for r in got]
    assert len(keys) == len(set(keys))
    _, want = duckdb_rows("SELECT DISTINCT topic, value FROM grid_messages WHERE value IS NOT NULL", odd)
    assert set(keys) == {(t, bytes(v)) for t, v in want}


def test_delivery_dedup_keeps_late_records(spark, tmp_path):
    from gridflux.streaming import jobs

    # Made-up records: the second file brings a retry of "a" and a new record that is hours late.
    schema = SCHEMAS["grid_messages"]
    source, out, checkpoint = (str(tmp_path / name) for name in ("records", "deduped", "checkpoint"))

    def land(*records):
        rows = []
        for offset, value, at in records:
            known = {"topic": "t", "value": value, "partition": 0, "offset": offset, "timestamp": at}
            rows.append(tuple(known.get(name) for name in schema.fieldNames()))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        jobs.run_delivery_dedup(spark, source, out, checkpoint)

    land((0, b"a", _t(12, 0)), (1, b"a", _t(12, 0, 5)), (2, b"b", _t(12, 1)))
    land((3, b"a", _t(12, 0, 30)), (4, b"late", _t(3, 0)))
    got = spark.read.schema(jobs.DELIVERIES).parquet(out).collect()
    assert sorted(bytes(r["value"]) for r in got) == [b"a", b"b", b"late"]


def _t(h, m, s=0):
    return datetime(2024, 1, 5, h, m, s, tzinfo=UTC)


def test_episodes_merge_alerts_closer_than_the_gap(spark, tmp_path):
    # Made-up readings: sensor A alerts at 0, 3 and 7 minutes, then alone at 20;
    # sensor B alerts twice 4m59s apart (one of them repeated) and again 5m01s later.
    rows = [
        (_t(0, 0), "S-A", "x", "voltage", 200.0, "kV", 0),
        (_t(0, 3), "S-A", "x", "voltage", 138.0, "kV", 1),
        (_t(0, 7), "S-A", "x", "voltage", 100.0, "kV", 0),
        (_t(0, 20), "S-A", "x", "voltage", 100.0, "kV", 0),
        (_t(0, 30), "S-A", "x", "voltage", 138.0, "kV", 0),
        (_t(1, 0), "S-B", "x", "frequency", 60.0, "Hz", 2),
        (_t(1, 0), "S-B", "x", "frequency", 60.0, "Hz", 2),
        (_t(1, 4, 59), "S-B", "x", "frequency", 70.0, "Hz", 0),
        (_t(1, 10), "S-B", "x", "frequency", 60.0, "Hz", 1),
        (datetime(2025, 1, 1, tzinfo=UTC), "S-B", "x", "frequency", 99.0, "Hz", 1),
    ]
    root = str(tmp_path)
    spark.createDataFrame(rows, SCHEMAS["sensor_readings"]).coalesce(1).write.parquet(root + "/sensor_readings.parquet")
    specs = [("voltage", "kV", Decimal("138.0000"), Decimal("6.9000")), ("frequency", "Hz", Decimal("60.0000"), Decimal("0.0500"))]
    spark.createDataFrame(specs, SCHEMAS["reading_specs"]).coalesce(1).write.parquet(root + "/reading_specs.parquet")
    got = sorted(tuple(r) for r in streams.stream_alert_episodes(spark, root).collect())
    assert got == [
        ("S-A", _t(0, 0).replace(tzinfo=None), _t(0, 7).replace(tzinfo=None), 3),
        ("S-B", _t(1, 0).replace(tzinfo=None), _t(1, 4, 59).replace(tzinfo=None), 2),
    ]


def test_episodes_run_without_a_control_folder(spark, odd, tmp_path):
    from gridflux.streaming import jobs

    base = str(tmp_path)
    jobs.run_alert_episodes(spark, odd, base + "/episodes", base + "/control", base + "/q", base + "/ck")
    assert spark.read.parquet(base + "/episodes").columns == ["sensor_id", "episode_start", "episode_end", "alert_count"]


def test_delivery_dedup_finds_copies_weeks_apart(spark, tmp_path):
    from gridflux.streaming import jobs

    # Made-up records: the same message is sent again three weeks later, next to a new one.
    schema = SCHEMAS["grid_messages"]
    source, out, checkpoint = (str(tmp_path / name) for name in ("records", "deduped", "checkpoint"))
    for day, values in ((1, [b"a"]), (22, [b"a", b"b"])):
        rows = [
            (None, value, "t", 0, day * 10 + at, datetime(2024, 1, day, tzinfo=UTC), 0) for at, value in enumerate(values)
        ]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(source)
        jobs.run_delivery_dedup(spark, source, out, checkpoint)
    assert sorted(bytes(r["value"]) for r in spark.read.parquet(out).collect()) == [b"a", b"b"]
