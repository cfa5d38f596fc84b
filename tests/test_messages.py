"""Message decoding checked against a plain-Python decoder of the same landed records."""

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq
import pytest

from gridflux.plans import messages as plans
from gridflux.sources import messages
from gridflux.sources.tables import SCHEMAS

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$")
NUMERIC = {
    messages.SENSOR_TOPIC: ("value", "quality_flag"),
    messages.POWER_TOPIC: ("generation_mw", "capacity_mw", "capacity_factor"),
}


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def python_reason(topic, value):
    if value is None or len(value) == 0:
        return "empty", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    for f in NUMERIC[topic]:
        v = obj.get(f)
        if v is not None and not is_number(v):
            return "bad_field", obj
    q = obj.get("quality_flag")
    if topic == messages.SENSOR_TOPIC and q is not None and not isinstance(q, int):
        return "bad_field", obj
    t = obj.get("time")
    if t is not None and not (isinstance(t, str) and ISO.match(t)):
        return "bad_field", obj
    if t is None:
        return "missing_field", obj
    if topic == messages.POWER_TOPIC and obj.get("station_id") is None:
        return "missing_field", obj
    if topic == messages.SENSOR_TOPIC and (
        (obj.get("sensor_id") is None and obj.get("station_id") is None) or obj.get("reading_type") is None
    ):
        return "missing_field", obj
    return None, obj


def landed(root):
    return pq.read_table(f"{root}/grid_messages.parquet").to_pylist()


def parse_time(s):
    return dt.datetime.fromisoformat(s.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rejects_match_python_decoder(spark, sf):
    from conftest import data_root

    root = data_root(sf)
    want = set()
    for r in landed(root):
        if r["topic"] in NUMERIC:
            why, _ = python_reason(r["topic"], r["value"])
            if why:
                want.add((r["topic"], r["partition"], r["offset"], why))
    got = {tuple(r) for r in plans.message_rejects(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_unified_feed_matches_python_decoder(spark, sf):
    from conftest import data_root

    root = data_root(sf)
    want = set()
    for r in landed(root):
        if r["topic"] not in NUMERIC:
            continue
        why, obj = python_reason(r["topic"], r["value"])
        if why:
            continue
        kind = "sensor" if r["topic"] == messages.SENSOR_TOPIC else "power"
        label = obj.get("sensor_id") if kind == "sensor" and obj.get("sensor_id") is not None else obj.get("station_id")
        want.add((r["topic"], r["partition"], r["offset"], kind, parse_time(obj["time"]), obj.get("station_id"), label))
    got = {tuple(r) for r in plans.unified_feed(spark, root).collect()}
    assert got == want


def test_sensor_ingest_matches_python_decoder(spark, sf001):
    from gridflux.plans import streams

    want = set()
    for r in landed(sf001):
        if r["topic"] != messages.SENSOR_TOPIC:
            continue
        why, obj = python_reason(r["topic"], r["value"])
        if why:
            continue
        sid = obj.get("sensor_id")
        if sid is None:
            sid = obj["station_id"] + "-" + obj["reading_type"].upper()
        flag = obj["quality_flag"] if "quality_flag" in obj else 0
        row = (parse_time(obj["time"]), sid, obj.get("station_name"), obj["reading_type"],
               None if obj.get("value") is None else float(obj["value"]), obj.get("unit"), flag,
               obj.get("station_id"), r["partition"], r["offset"])
        widths_ok = len(sid) <= 50 and len(row[2] or "") <= 100 and len(row[3]) <= 50 and len(row[5] or "") <= 20
        if widths_ok:
            want.add(row)
    got = {tuple(r) for r in streams.sensor_message_ingest(spark, sf001).collect()}
    assert got == want


def half_away(x, places):
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_generation_ingest_matches_python_decoder(spark, sf001):
    from gridflux.plans import streams

    want = {}
    for r in landed(sf001):
        if r["topic"] != messages.POWER_TOPIC:
            continue
        why, obj = python_reason(r["topic"], r["value"])
        if why:
            continue
        gen, cap, cf = obj.get("generation_mw"), obj.get("capacity_mw"), obj.get("capacity_factor")
        g = float(gen) if gen is not None else (half_away(cap * cf, 2) if cap is not None and cf is not None else None)
        f = float(cf) if cf is not None else (half_away(gen / cap, 4) if gen is not None and cap not in (None, 0) else None)
        if len(obj["station_id"]) > 50 or len(obj.get("station_type") or "") > 50:
            continue
        want[(r["partition"], r["offset"])] = (parse_time(obj["time"]), obj["station_id"], g, f, obj.get("station_type"),
                                                None, None if cap is None else float(cap))
    got = {(r["source_partition"], r["source_offset"]): tuple(r)[:7] for r in streams.generation_message_ingest(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[:2] == w[:2] and g[4:] == w[4:]
        for a, b in zip(g[2:4], w[2:4]):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12)


def test_publish_round_trips_rows(spark, odd):
    from gridflux.sources.tables import scan_table

    published = plans.readings_message_publish(spark, odd)
    rows = scan_table(spark, odd, "sensor_readings").collect()
    decoded = []
    for r in published.collect():
        assert r["topic"] == messages.SENSOR_TOPIC and r["key"] is None
        m = json.loads(bytes(r["value"]).decode("utf-8"))
        assert set(m) == {"time", "sensor_id", "station_id", "station_name", "reading_type", "value", "unit", "quality_flag"}
        assert re.match(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}\+00:00$", m["time"])
        decoded.append((parse_time(m["time"]), m["sensor_id"], m["station_name"], m["reading_type"], m["value"], m["unit"], m["quality_flag"]))
    expected = [(r["time"], r["sensor_id"], r["location"], r["reading_type"],
                 None if r["value"] is None or math.isnan(r["value"]) else r["value"], r["unit"], r["quality_flag"]) for r in rows]
    key = lambda t: tuple("" if x is None else str(x) for x in t)
    assert sorted(decoded, key=key) == sorted(expected, key=key)


def test_retention_sweep(spark, sf001):
    from compare import assert_same

    assert_same(plans.retention_sweep(spark, sf001), plans.RETENTION_SWEEP_SQL, sf001)


def test_lag_percentiles_within_rank_error(spark, sf001):
    feed = plans.unified_feed(spark, sf001)
    got = plans.message_lag_percentiles(spark, sf001).collect()
    import collections

    lags = collections.defaultdict(list)
    from gridflux.plans.messages import _records
    from gridflux.sources.messages import unified_feed

    for r in unified_feed(_records(spark, sf001)).collect():
        lag = (r["timestamp"] - r["time"]).total_seconds()
        lags[(r["topic"], r["timestamp"].replace(minute=0, second=0, microsecond=0))].append(lag)
    assert len(got) == len(lags) and feed.count() == sum(len(v) for v in lags.values())
    for row in got:
        vals = sorted(lags[(row["topic"], row["hour"])])
        n = len(vals)
        assert row["n"] == n
        for q, v in ((0.5, row["p50"]), (0.95, row["p95"]), (0.99, row["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if math.isclose(x, v, rel_tol=1e-9, abs_tol=1e-6)]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_power_messages_round_trip(spark, odd):
    from pyspark.sql import functions as F

    from compare import _norm
    from gridflux.sources.tables import scan_table

    gen = scan_table(spark, odd, "power_generation").where("time IS NOT NULL AND station_id IS NOT NULL")
    records = messages.encode_power(gen, scan_table(spark, odd, "grid_stations")).withColumn(
        "partition", F.lit(0)
    ).withColumn("offset", F.monotonically_increasing_id())
    decoded = messages.decode(records, messages.POWER_TOPIC)
    assert decoded.where("reason IS NOT NULL").count() == 0
    # Messages that carried both values: those are never changed by the decoder.
    back = messages.to_power_generation(decoded.where("m.generation_mw IS NOT NULL AND m.capacity_factor IS NOT NULL"))
    both = "generation_mw IS NOT NULL AND capacity_factor IS NOT NULL AND NOT isnan(generation_mw) AND NOT isnan(capacity_factor)"
    cols = ["time", "station_id", "generation_mw", "capacity_factor"]
    pick = lambda df: sorted((tuple(_norm(v) for v in r) for r in df.where(both).select(*cols).collect()), key=str)
    assert pick(back) == pick(gen)


def test_two_objects_in_one_record_are_bad_json(spark):
    # Made-up records: one clean message, two messages run together, and one with trailing text.
    one = b'{"time": "2024-01-01T00:00:00Z", "sensor_id": "A", "reading_type": "voltage", "value": 1.5}'
    rows = [(one, 0), (one + one, 1), (one + b" tail", 2), (one + b"  ", 3)]
    rows += [
        (one + b"," + one, 4), (one + b"]", 5), (one.replace(b'"', b"'"), 6),
        (one.replace(b"1.5", b'"NaN"'), 7), (one.replace(b"1.5", b'"Infinity"'), 8),
    ]
    df = spark.createDataFrame(
        [(v, messages.SENSOR_TOPIC, 0, o) for v, o in rows], "value binary, topic string, partition int, offset long"
    )
    got = {r["offset"]: r["reason"] for r in messages.decode(df, messages.SENSOR_TOPIC).collect()}
    assert got == {0: None, 1: "bad_json", 2: "bad_json", 3: None,
                   4: "bad_json", 5: "bad_json", 6: "bad_json", 7: "bad_field", 8: "bad_field"}


def test_repeated_field_names_are_bad_json(spark):
    # Made-up message that gives two values at once.
    body = b'{"time":"2024-01-01T00:00:00Z","sensor_id":"a","reading_type":"voltage","value":1,"value":2}'
    known = {"value": body, "topic": messages.SENSOR_TOPIC, "partition": 0, "offset": 1}
    row = tuple(known.get(name) for name in SCHEMAS["grid_messages"].fieldNames())
    got = messages.message_rejects(spark.createDataFrame([row], SCHEMAS["grid_messages"])).collect()
    assert [r["reason"] for r in got] == ["bad_json"]
