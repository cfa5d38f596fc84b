import json
from collections import defaultdict
from datetime import datetime

import pytest
from compare import assert_same

from gridflux.operators.footprint import regional_footprint
from gridflux.plans import marts
from gridflux.plans.messages import message_schema_report
from gridflux.sources.messages import field_types
from gridflux.sources.tables import scan_table

CASES = [
    (marts.regional_carbon_footprint, marts.REGIONAL_CARBON_FOOTPRINT_SQL),
    (marts.station_performance_mart, marts.STATION_PERFORMANCE_MART_SQL),
    (marts.outage_training_set, marts.OUTAGE_TRAINING_SET_SQL),
]


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf0001, odd, job, sql, part):
    root = odd if part == "odd" else sf0001
    assert_same(job(spark, root), sql, root, rel=1e-7)


def test_footprint_of_a_small_grid(spark):
    at = datetime(2024, 1, 1, 5, 30)
    demand = spark.createDataFrame([(at, "north", 100.0), (at, "south", 50.0)], "time timestamp, region string, demand_mw double")
    generation = spark.createDataFrame(
        [(at, "N1", "wind", 60.0), (at, "S1", "gas", 140.0), (at, "S1", "peat", 999.0), (at, "N1", "wind", None)],
        "time timestamp, station_id string, fuel_type string, generation_mw double",
    )
    stations = spark.createDataFrame([("N1", "north"), ("S1", "south")], "station_id string, region string")
    factors = spark.createDataFrame([("wind", 0.0), ("gas", 0.5)], "fuel_type string, tons_per_mwh double")
    rows = regional_footprint(demand, generation, stations, factors).collect()
    # north imports 40 MWh at 70 t / 200 MWh, south uses 50 MWh of its own gas
    assert {r.region: (r.own_mwh, r.imported_mwh, round(r.tons, 9)) for r in rows} == {
        "north": (60.0, 40.0, 14.0), "south": (140.0, 0.0, 25.0),
    }


def _plain_report(records):
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    found, used = defaultdict(list), defaultdict(int)

    def refuse(name):
        raise ValueError(name)

    for r in records:
        try:
            message = json.loads(bytes(r.value).decode(), parse_constant=refuse)
        except (ValueError, TypeError):
            continue
        if isinstance(message, dict):
            used[r.topic] += 1
            for field, value in message.items():
                found[r.topic, field, kinds[type(value)]].append(r.timestamp)
    return {k: (len(t), round(len(t) / used[k[0]], 9), min(t), max(t)) for k, t in found.items()}


def _got(report):
    return {
        (r.topic, r.field, r.json_type): (r.records, round(r.share, 9), r.first_seen, r.last_seen) for r in report.collect()
    }


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_schema_report_equals_plain_decoding(spark, sf0001, odd, part):
    root = odd if part == "odd" else sf0001
    assert _got(message_schema_report(spark, root)) == _plain_report(scan_table(spark, root, "grid_messages").collect())


def test_schema_report_of_odd_messages(spark):
    # made-up messages, some of them broken on purpose
    texts = [b'{"a":"5","A":5}', b'{"a":null,"b":{"c":1},"d":[1]}', b"{}", b'{"a":1} {"a":2}', b"[1]", b'{"a":1', b"\xff", b"", None,
             b'{"a b":1.5e3,"\\u0061":true}', b'1,"x":2', b' {"d" : false} ']
    records = spark.createDataFrame(
        [("t", datetime(2024, 1, 1, i), text) for i, text in enumerate(texts)], "topic string, timestamp timestamp, value binary"
    )
    got = _got(field_types(records))
    assert got == _plain_report(records.collect())
    assert got["t", "a", "string"][:2] == (1, 0.2)
