"""The recurring load and rollup: any schedule, repeats and crashes give the rollup of all accepted readings."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from gridflux.operators import cycle
from gridflux.plans import streams
from gridflux.sources import store
from gridflux.sources.messages import SENSOR_TOPIC
from gridflux.sources.tables import SCHEMAS, scan_table

UTC = timezone.utc
START = datetime(2024, 1, 1, tzinfo=UTC)


def rows(df):
    """Comparable rows; sums of doubles depend on their order in the last digits."""
    plain = [tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect()]
    return sorted(plain, key=str)


def record(offset: int, at: datetime, landed: datetime, value: float = 1.0, body: bytes | None = None):
    """A made-up broker record of one reading."""
    fields = {"time": at.isoformat(), "sensor_id": "GS-1-VOLTAGE", "reading_type": "voltage", "value": value}
    known = {
        "value": json.dumps(fields).encode() if body is None else body, "topic": SENSOR_TOPIC,
        "partition": 0, "offset": offset, "timestamp": landed, "timestampType": 0,
    }
    return tuple(known.get(name) for name in SCHEMAS["grid_messages"].fieldNames())


def frame(spark, *records):
    return spark.createDataFrame(list(records), SCHEMAS["grid_messages"])


def test_accepts_what_the_stream_accepts(spark, odd):
    taken = cycle.judged_messages(scan_table(spark, odd, "grid_messages")).where("accepted")
    streamed = streams.sensor_message_ingest(spark, odd)
    assert rows(taken.select(*streamed.columns)) == rows(streamed)


def test_late_records_correct_old_hours_and_others_stay(spark, tmp_path):
    base, hour = str(tmp_path), timedelta(hours=1)
    first = [record(1, START, START, 1.0), record(2, START + hour, START + hour, 5.0), record(3, START, START, body=b"{")]
    cycle.run_cycle(frame(spark, *first), START + 2 * hour, base)
    # the late record is older than all others and lands after their run
    late = [record(4, START, START, 3.0), record(5, START, START + 9 * hour, 7.0)]
    got = cycle.run_cycle(frame(spark, *first, *late), START + 3 * hour, base)
    assert {(r["hour"].hour, r["avg_value"], r["reading_count"]) for r in got.collect()} == {(0, 2.0, 2), (1, 5.0, 1)}
    loaded = store.read_loads(spark, base + "/sensor_readings", cycle.LOADED)
    assert {r["source_offset"]: r["reason"] for r in loaded.collect()} == {1: None, 2: None, 3: "bad_json", 4: None}


def test_run_that_died_before_the_rollup_is_finished_by_the_next(spark, tmp_path):
    base, records = str(tmp_path), frame(spark, record(1, START, START))
    cycle.load_new(records, START + timedelta(hours=1), base + "/sensor_readings")
    # leftovers of a load that never completed count for nothing
    half = store.read_loads(spark, base + "/sensor_readings", cycle.LOADED).drop("accepted", "event_date")
    half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        base + "/sensor_readings/load=v0/accepted=true/event_date=2024-01-01"
    )
    got = cycle.run_cycle(records, START + timedelta(hours=1), base)
    assert [r["reading_count"] for r in got.collect()] == [1]


def test_nothing_landed(spark, tmp_path):
    assert cycle.run_cycle(frame(spark), START, str(tmp_path)).collect() == []
