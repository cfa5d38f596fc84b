"""Live checks and publication: independent of how the stream is cut, and safe across restarts."""

from datetime import datetime, timedelta, timezone

import pytest
from compare import assert_same

from gridflux.plans import streams
from gridflux.sources import messages, store
from gridflux.sources.tables import SCHEMAS, scan_table
from gridflux.streaming import checks, jobs

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
MINUTE = timedelta(minutes=1)


@pytest.mark.parametrize(
    "job,sql",
    [
        (streams.stream_quality_checks, streams.STREAM_QUALITY_CHECKS_SQL),
        (streams.stream_generation_publish, streams.STREAM_GENERATION_PUBLISH_SQL),
    ],
    ids=["checks", "publish"],
)
def test_stream_equals_batch(spark, sf0001, odd, job, sql):
    for root in (sf0001, odd):
        assert_same(job(spark, root), sql, root, rel=0)


def reading(at, flag=0):
    return (at, "GS-1-VOLTAGE", None, "voltage", 1.0, None, flag)


def test_counts_do_not_depend_on_the_cut(spark, tmp_path):
    # The edges of an instant: an hour before it is too old, the instant itself counts.
    rows = [reading(START), reading(START + MINUTE, 1), reading(START + 15 * MINUTE, None), reading(START + 61 * MINUTE, -1)]
    rows += [rows[1]]
    source, table, checkpoint = (str(tmp_path / name) for name in ("readings", "report", "checkpoint"))
    span = (START, START + 120 * MINUTE)
    for row in reversed(rows):  # the oldest readings land last, each in a run of its own
        spark.createDataFrame([row], SCHEMAS["sensor_readings"]).write.mode("append").parquet(source)
        stream = jobs.stream_source(spark, source, SCHEMAS["sensor_readings"])
        got = checks.run_quality_checks(stream, table, checkpoint, *span).collect()
    counts = {(row["as_of"].replace(tzinfo=timezone.utc), row["check"]): row["value"] for row in got}
    for at in range(0, 121, 15):
        instant = START + at * MINUTE
        recent = [r for r in rows if instant - 60 * MINUTE < r[0] <= instant]
        assert counts[instant, "check_0"] == len(recent)
        assert counts[instant, "check_1"] == sum((r[6] or 0) > 0 for r in recent)
    assert len(got) == 18


def test_report_is_joined_in_many_tasks(spark, odd, monkeypatch):
    """Only the finished rows may meet in one task, not the sort buffers of all parts of the join."""
    plans, publish = [], store.publish_version

    def watched(df, table):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString().splitlines()[0])
        return publish(df, table)

    monkeypatch.setattr(store, "publish_version", watched)
    assert streams.stream_quality_checks(spark, odd).count() == 5376
    assert plans and set(plans) == {"Repartition 1, true"}


def test_restart_publishes_each_sample_once(spark, odd, tmp_path):
    samples = scan_table(spark, odd, "power_generation").limit(40).collect()
    stations = scan_table(spark, odd, "grid_stations")
    source, topic, checkpoint = (str(tmp_path / name) for name in ("samples", "topic", "checkpoint"))
    for part in (samples[:25], samples[25:]):
        spark.createDataFrame(part, SCHEMAS["power_generation"]).write.mode("append").parquet(source)
        jobs.run_generation_publish(spark, source, stations, topic, checkpoint)
    got = messages.decode_power(spark.read.schema(streams.MESSAGE).parquet(topic)).select("time", "station_id")
    assert sorted(map(tuple, got.collect())) == sorted((r["time"], r["station_id"]) for r in samples)


def test_callers_own_source_and_sink(spark, odd, tmp_path):
    """A broker is reached through the caller's stream and writer; here both are files."""
    stream = jobs.stream_source(spark, f"{odd}/power_generation.parquet", SCHEMAS["power_generation"])
    stations = scan_table(spark, odd, "grid_stations")
    out = str(tmp_path / "broker")

    def to_broker(writer):
        return writer.format("json").option("path", out)

    jobs.run_generation_publish(spark, stream, stations, to_broker, str(tmp_path / "checkpoint"))
    assert spark.read.json(out).count() == scan_table(spark, odd, "power_generation").count()

    records = jobs.stream_source(spark, f"{odd}/grid_messages.parquet", SCHEMAS["grid_messages"])
    table = str(tmp_path / "readings")
    jobs.run_sensor_ingest(spark, records, table, str(tmp_path / "rejects"), str(tmp_path / "ingest"))
    assert spark.read.parquet(table).count() == streams.sensor_message_ingest(spark, odd).count()
