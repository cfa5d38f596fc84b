"""Properties: results do not depend on chunking or block sizes, and streams restart cleanly."""

from datetime import datetime, timezone

from compare import _norm
from pyspark.sql import functions as F

from gridflux.operators import sensors, sequence
from gridflux.sources.tables import SCHEMAS, scan_table
from gridflux.streaming import jobs

UTC = timezone.utc


def rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=str)


def test_control_chart_blocks_do_not_change_results(spark, sf001):
    r = scan_table(spark, sf001, "sensor_readings")
    assert rows(sensors.control_chart(r, block_size=25)) == rows(sensors.control_chart(r))


def test_previous_row_does_not_depend_on_chunk_width(spark, sf001):
    times = scan_table(spark, sf001, "sensor_readings").select("sensor_id", "time").distinct()
    by_hour = sequence.previous_row(times.withColumn("_c", sequence.hour_chunk("time")), ["sensor_id"], ["time"], "_c", ["time"])
    by_day = sequence.previous_row(times.withColumn("_c", sequence.day_chunk("time")), ["sensor_id"], ["time"], "_c", ["time"])
    one = sequence.previous_row(times.withColumn("_c", F.lit(0)), ["sensor_id"], ["time"], "_c", ["time"])
    pick = ["sensor_id", "time", "prev.time"]
    assert rows(by_hour.select(*pick)) == rows(by_day.select(*pick)) == rows(one.select(*pick))


def test_running_total_matches_a_single_window(spark, sf001):
    from pyspark.sql import Window

    df = scan_table(spark, sf001, "sensor_readings").select("sensor_id", "time", "value").where("value IS NOT NULL")
    df = df.dropDuplicates(["sensor_id", "time"]).withColumn("_c", sequence.hour_chunk("time"))
    got = sequence.running_total(df, ["sensor_id"], ["time"], "_c", F.lit(1), "pos")
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("sensor_id").orderBy("time")).cast("long"))
    assert rows(got.select("sensor_id", "time", "pos")) == rows(want.select("sensor_id", "time", "pos"))


def _reading(t, sensor, value, flag=0):
    return (t, sensor, "x", "voltage", value, "kV", flag)


def test_stream_rollup_drops_late_rows_and_restarts_without_double_counting(spark, tmp_path):
    # Made-up readings landing in three files: on time, then one row 3 h late and one 1 h late.
    root = str(tmp_path)
    src = root + "/sensor_readings.parquet"
    t = lambda h, m=0: datetime(2024, 1, 5, h, m, tzinfo=UTC)
    first = [_reading(t(10), "S-A", 1.0), _reading(t(10, 30), "S-A", 3.0), _reading(t(14), "S-A", 5.0)]
    spark.createDataFrame(first, SCHEMAS["sensor_readings"]).coalesce(1).write.mode("append").parquet(src)
    table, ck = root + "/rollup", root + "/ck"
    jobs.run_hourly_rollup(spark, root, table, root + "/q", ck)
    late = [_reading(t(10, 45), "S-A", 100.0), _reading(t(13, 15), "S-A", 7.0)]
    spark.createDataFrame(late, SCHEMAS["sensor_readings"]).coalesce(1).write.mode("append").parquet(src)
    jobs.run_hourly_rollup(spark, root, table, root + "/q", ck)
    jobs.run_hourly_rollup(spark, root, table, root + "/q", ck)  # nothing new: a restart changes nothing
    got = {r["hour"].hour: (r["avg_value"], r["reading_count"]) for r in spark.read.parquet(table).collect()}
    # The 10:45 row is more than 2 hours behind 14:00 and is dropped; 13:15 is within the lateness.
    assert got == {10: (2.0, 2), 14: (5.0, 1), 13: (7.0, 1)}


def test_ingest_restart_neither_loses_nor_repeats(spark, sf0001, tmp_path):
    base = str(tmp_path)
    args = (spark, sf0001 + "/grid_messages.parquet", base + "/t", base + "/r", base + "/ck")
    jobs.run_sensor_ingest(*args)
    first = spark.read.parquet(base + "/t").count()
    jobs.run_sensor_ingest(*args)
    again = spark.read.parquet(base + "/t")
    assert again.count() == first > 0
    assert again.select("source_partition", "source_offset").distinct().count() == first


def test_trend_runs_with_entries_tied_on_time_and_value(spark):
    # Made-up series: two rows share a time and value but differ in their flag.
    t = lambda m: datetime(2024, 1, 5, 10, m, tzinfo=UTC)
    rows = [
        _reading(t(0), "S-A", 1.0), _reading(t(1), "S-A", 2.0), _reading(t(2), "S-A", 3.0, 0),
        _reading(t(2), "S-A", 3.0, 1), _reading(t(3), "S-A", 3.0), _reading(t(4), "S-A", 3.0),
        _reading(t(5), "S-A", 2.0), _reading(t(6), "S-A", 1.0), _reading(t(7), "S-A", 0.0),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["sensor_readings"])
    got = sorted((r["direction"], r["start_time"].minute, r["end_time"].minute, r["length"]) for r in sensors.trend_runs(df).collect())
    # Entries: 1, 2, 3, 3, 3, 3, 2, 1, 0 -> rising x3, flat x4, falling x4.
    assert got == [("falling", 4, 7, 4), ("flat", 2, 4, 4)]


def test_run_operators_do_not_depend_on_chunk_width(spark, sf001):
    r = scan_table(spark, sf001, "sensor_readings")
    specs = scan_table(spark, sf001, "reading_specs")
    assert rows(sensors.trend_runs(r, chunk_minutes=1)) == rows(sensors.trend_runs(r, chunk_minutes=24 * 60))
    assert rows(sensors.frequency_excursions(r, specs, chunk_minutes=1)) == rows(
        sensors.frequency_excursions(r, specs, chunk_minutes=24 * 60)
    )
    assert rows(sensors.feed_gap_report(r, chunk_minutes=1)) == rows(sensors.feed_gap_report(r, chunk_minutes=24 * 60))
