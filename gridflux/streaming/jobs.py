"""Structured Streaming jobs over landed tables and broker records.

Every job reads its input with a declared schema through the file stream
source, keeps its progress in a checkpoint folder, and writes through an
exactly-once file sink or an idempotent ``foreachBatch`` upsert, so a restart
from the checkpoint neither loses nor repeats rows and a replayed micro-batch
changes nothing. Rows dated after ``FUTURE_AFTER`` are faulty clocks: they are
written to a quarantine table before the watermark sees them, so one bad row
cannot advance event time and expire good state.

Each ``run_*`` function starts its queries with ``availableNow`` (process what
has landed, then stop) and returns the query handles; calling it again with the
same folders resumes from the checkpoints.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from gridflux.functions.grid import flagged
from gridflux.operators import quality, sensors
from gridflux.operators.joins import bounded_broadcast
from gridflux.session import materialize
from gridflux.sources import messages, store
from gridflux.sources.tables import HOURLY_AGGREGATES, SCHEMAS, table_path

UTC = timezone.utc
FUTURE_AFTER = datetime(2024, 1, 30, tzinfo=UTC)
LATENESS = "2 hours"
END_OF_STREAM_SENSOR = "__end_of_stream__"


def stream_source(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A file stream over a landed Parquet table (a folder, or a single file)."""
    if store.path_exists(spark, path) and not _is_dir(spark, path):
        parent = path.rsplit("/", 1)[0]
        return spark.readStream.schema(schema).option("basePath", parent).parquet(path[:-1] + "[" + path[-1] + "]")
    return spark.readStream.schema(schema).parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath, fs = store._hadoop_path(spark, path)
    return bool(fs.getFileStatus(jpath).isDirectory())


def record_stream(spark: SparkSession, records: str | DataFrame) -> DataFrame:
    """Broker records as a stream: from the folder they land in, or the caller's own stream.

    A Kafka source has the same columns, so ``spark.readStream.format("kafka")...load()`` fits as it is.
    """
    return records if isinstance(records, DataFrame) else stream_source(spark, records, SCHEMAS["grid_messages"])


def table_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    return stream_source(spark, table_path(root, table), SCHEMAS[table])


def is_future(time_col: str = "time", after: datetime = FUTURE_AFTER) -> Column:
    return F.col(time_col) > F.lit(after).cast("timestamp")


def _await(queries: Sequence[StreamingQuery]) -> list[StreamingQuery]:
    for q in queries:
        q.awaitTermination()
    return list(queries)


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = ()) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.trigger(availableNow=True).start(path)


#: Where messages go: a folder, or a function that points a stream writer at a broker.
Sink = str | Callable[[DataStreamWriter], DataStreamWriter]


def publish(published: DataFrame, sink: Sink, checkpoint: str) -> StreamingQuery:
    """Publish a stream of (topic, key, value) messages.

    For a broker, ``sink`` sets format and options, for example
    ``lambda w: w.format("kafka").option("kafka.bootstrap.servers", hosts)``. A folder receives each
    message exactly once, also across restarts; a broker that does not deduplicate, at least once.
    """
    if isinstance(sink, str):
        return _file_sink(published, sink, checkpoint)
    writer = published.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    return sink(writer).trigger(availableNow=True).start()


def quarantine_future(
    df: DataFrame, path: str, checkpoint: str, after: datetime = FUTURE_AFTER
) -> tuple[DataFrame, StreamingQuery]:
    """Split rows timed after ``after`` into a quarantine table; return the remaining stream."""
    q = _file_sink(df.where(is_future(after=after)), path, checkpoint)
    return df.where(~is_future(after=after)), q


# ----------------------------------------------------------------------------- ingest


def run_sensor_ingest(spark: SparkSession, records: str | DataFrame, table: str, rejects: str, checkpoints: str) -> list[StreamingQuery]:
    """Sensor messages → raw readings table (partitioned by UTC date); failures → rejects with a reason."""
    src = record_stream(spark, records)
    decoded = messages.decode(src, messages.SENSOR_TOPIC)
    rows = messages.to_sensor_readings(decoded).withColumn("_why", quality.reasons())
    accepted = rows.where(F.size("_why") == 0).drop("_why").withColumn("event_date", F.to_date("time"))
    bad_decode = decoded.where(F.col("reason").isNotNull()).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "reason"
    )
    bad_rows = rows.where(F.size("_why") > 0).select(
        "source_partition", "source_offset", F.array_join("_why", ",").alias("reason")
    )
    q1 = _file_sink(accepted, table, checkpoints + "/accepted", ["event_date"])
    q2 = _file_sink(bad_decode.unionByName(bad_rows), rejects, checkpoints + "/rejects")
    return _await([q1, q2])


def run_generation_ingest(spark: SparkSession, records: str | DataFrame, table: str, rejects: str, checkpoints: str) -> list[StreamingQuery]:
    """Power messages → raw generation table, deriving the missing one of output and factor."""
    src = record_stream(spark, records)
    decoded = messages.decode(src, messages.POWER_TOPIC)
    rows = messages.to_power_generation(decoded).withColumn(
        "_why", quality.reasons(quality.GENERATION_NOT_NULL, quality.GENERATION_WIDTHS)
    )
    accepted = rows.where(F.size("_why") == 0).drop("_why").withColumn("event_date", F.to_date("time"))
    bad_decode = decoded.where(F.col("reason").isNotNull()).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "reason"
    )
    bad_rows = rows.where(F.size("_why") > 0).select(
        "source_partition", "source_offset", F.array_join("_why", ",").alias("reason")
    )
    q1 = _file_sink(accepted, table, checkpoints + "/accepted", ["event_date"])
    q2 = _file_sink(bad_decode.unionByName(bad_rows), rejects, checkpoints + "/rejects")
    return _await([q1, q2])


#: Distinct broker records as stored: partitioned by date, with the digest that copies are found by.
DELIVERIES = "topic string, value binary, partition int, offset bigint, timestamp timestamp, digest string, event_date date"


def run_delivery_dedup(spark: SparkSession, records: str | DataFrame, out: str, checkpoint: str, days_apart: int | None = None) -> list[StreamingQuery]:
    """Keep one copy of each (topic, value), however late a producer repeats it.

    Each micro-batch is compared with the topics and digests stored before, so a record that lands late is
    kept unless it is a copy, nothing is held in stream state, and a replayed micro-batch finds its own
    rows and adds none. Where repeats are known to follow within some days, ``days_apart`` leaves all
    other date folders closed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = batch.dropDuplicates(["topic", "digest"])
        if store.path_exists(session, out):
            known = session.read.schema(DELIVERIES).parquet(out)
            if days_apart is not None:
                dates = batch.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last")).first()
                near = F.col("event_date").between(
                    F.date_sub(F.lit(dates["first"]).cast("date"), days_apart),
                    F.date_add(F.lit(dates["last"]).cast("date"), days_apart),
                )
                known = known.where(near | F.col("event_date").isNull())
            same = fresh["topic"].eqNullSafe(known["topic"]) & (fresh["digest"] == known["digest"])
            fresh = fresh.join(known, same, "left_anti")
        fresh.write.mode("append").partitionBy("event_date").parquet(out)

    hashed = (
        record_stream(spark, records)
        .where(F.col("value").isNotNull())
        .select(
            "topic", "value", "partition", "offset", "timestamp",
            F.sha2("value", 256).alias("digest"), F.to_date("timestamp").alias("event_date"),
        )
    )
    query = (
        hashed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    return _await([query])


# ----------------------------------------------------------------------------- rollups


def _rollup_upsert(spark: SparkSession, table: str, keys: Sequence[str], time_col: str, schema: StructType, staging: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        # Update mode emits one row per aggregation group, so keys are unique by construction.
        store.upsert_table(spark, table, batch, keys, time_col, schema, f"{staging}/{batch_id}", check_keys=False)

    return write


def run_hourly_rollup(spark: SparkSession, root: str, table: str, quarantine: str, checkpoints: str, future_after: datetime = FUTURE_AFTER) -> list[StreamingQuery]:
    """Hourly rollup per sensor and type with two hours of allowed lateness, upserted per micro-batch.

    Update mode emits the full current aggregate of every group a batch touched,
    and the upsert replaces that group in the table, so replays are harmless.
    """
    src = table_stream(spark, root, "sensor_readings")
    on_time, q0 = quarantine_future(src, quarantine, checkpoints + "/quarantine", future_after)
    agg = (
        on_time.withWatermark("time", LATENESS)
        .groupBy(F.window("time", "1 hour").alias("w"), "sensor_id", "reading_type")
        .agg(
            F.avg("value").alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.count(F.lit(1)).alias("reading_count"),
        )
        .select(F.col("w.start").alias("hour"), "sensor_id", "reading_type", "avg_value", "min_value", "max_value", "reading_count")
    )
    q1 = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoints + "/rollup")
        .foreachBatch(_rollup_upsert(spark, table, ["hour", "sensor_id", "reading_type"], "hour", HOURLY_AGGREGATES, table + "-staging"))
        .trigger(availableNow=True)
        .start()
    )
    return _await([q0, q1])


SLIDING_SCHEMA = StructType(
    [StructField("window_start", TimestampType()), StructField("window_end", TimestampType())]
    + [f for f in HOURLY_AGGREGATES.fields if f.name != "hour"]
)


def run_sliding_rollup(spark: SparkSession, root: str, table: str, quarantine: str, checkpoints: str, future_after: datetime = FUTURE_AFTER) -> list[StreamingQuery]:
    """One-hour windows sliding every 15 minutes per sensor and type, upserted per micro-batch."""
    src = table_stream(spark, root, "sensor_readings")
    on_time, q0 = quarantine_future(src, quarantine, checkpoints + "/quarantine", future_after)
    agg = (
        on_time.withWatermark("time", LATENESS)
        .groupBy(F.window("time", "1 hour", "15 minutes").alias("w"), "sensor_id", "reading_type")
        .agg(
            F.avg("value").alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.count(F.lit(1)).alias("reading_count"),
        )
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sensor_id", "reading_type",
            "avg_value", "min_value", "max_value", "reading_count",
        )
    )
    q1 = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoints + "/rollup")
        .foreachBatch(
            _rollup_upsert(spark, table, ["window_start", "sensor_id", "reading_type"], "window_start", SLIDING_SCHEMA, table + "-staging")
        )
        .trigger(availableNow=True)
        .start()
    )
    return _await([q0, q1])


# ----------------------------------------------------------------------------- alerts


def qualifying_alerts(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Readings that are flagged or out of range, with the alert reason (stream-static join)."""
    checked = sensors.range_flags(sensors.with_spec(readings, specs))
    oor = F.coalesce(F.col("out_of_range"), F.lit(False))
    reason = F.when(flagged() & oor, "both").when(flagged(), "flagged").when(oor, "out_of_range")
    return checked.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "sensor_id", "time", "reason", "value"
    )


def alert_messages(alerts: DataFrame) -> DataFrame:
    body = F.struct(
        "sensor_id",
        F.date_format("time", messages.ISO_MICROS_FORMAT).alias("time"),
        "reason",
        F.when(~F.isnan("value"), F.col("value")).alias("value"),
        F.coalesce(F.isnan("value"), F.lit(False)).alias("is_nan"),  # JSON has no NaN
    )
    return alerts.select(
        F.lit(messages.ALERT_TOPIC).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
    )


ALERT_MESSAGE = "sensor_id string, time string, reason string, value double, is_nan boolean"


def decode_alerts(records: DataFrame) -> DataFrame:
    m = F.from_json(F.col("value").cast("string"), ALERT_MESSAGE)
    return records.select(m.alias("m")).select(
        "m.sensor_id", messages.event_time("m.time").alias("time"), "m.reason",
        F.when(F.col("m.is_nan"), F.lit(float("nan"))).otherwise(F.col("m.value")).alias("value"),
    )


def run_reading_alerts(spark: SparkSession, root: str, sink: Sink, quarantine: str, checkpoints: str, future_after: datetime = FUTURE_AFTER) -> list[StreamingQuery]:
    """Publish one alert message per (sensor_id, time) holding a flagged or out-of-range reading."""
    src = table_stream(spark, root, "sensor_readings")
    specs = spark.read.schema(SCHEMAS["reading_specs"]).parquet(table_path(root, "reading_specs"))
    on_time, q0 = quarantine_future(src, quarantine, checkpoints + "/quarantine", future_after)
    alerts = (
        qualifying_alerts(on_time.withWatermark("time", LATENESS), specs)
        .dropDuplicates(["sensor_id", "time"])
    )
    q1 = publish(alert_messages(alerts), sink, checkpoints + "/alerts")
    return _await([q0, q1])


def run_generation_publish(
    spark: SparkSession, samples: str | DataFrame, stations: DataFrame, sink: Sink, checkpoint: str
) -> list[StreamingQuery]:
    """Publish every power output sample, from its landed table or the caller's stream, as a message
    on the generation topic, completed with the station's name, type and capacity."""
    if isinstance(samples, str):
        samples = stream_source(spark, samples, SCHEMAS["power_generation"])
    return _await([publish(messages.encode_power(samples, stations), sink, checkpoint)])


def run_alert_episodes(
    spark: SparkSession, root: str, out: str, control_dir: str, quarantine: str, checkpoints: str,
    gap: timedelta = timedelta(minutes=5), min_count: int = 2, future_after: datetime = FUTURE_AFTER,
) -> list[StreamingQuery]:
    """Merge each sensor's alerts less than ``gap`` apart and emit each closed episode once.

    ``control_dir`` is a stream of control rows; an end-of-stream marker there (see
    ``write_end_of_stream``) advances the watermark so every open episode closes.
    """
    src = table_stream(spark, root, "sensor_readings")
    specs = spark.read.schema(SCHEMAS["reading_specs"]).parquet(table_path(root, "reading_specs"))
    on_time, q0 = quarantine_future(src, quarantine, checkpoints + "/quarantine", future_after)
    if not store.path_exists(spark, control_dir):
        # An empty control folder: the stream then closes episodes only as later alerts arrive.
        spark.createDataFrame([], SCHEMAS["sensor_readings"]).write.parquet(control_dir)
    control = stream_source(spark, control_dir, SCHEMAS["sensor_readings"])
    # sessions that touch are joined, so alerts exactly one gap apart need a session one tick shorter
    apart = f"{gap // timedelta(microseconds=1) - 1} microseconds"
    keys = qualifying_alerts(on_time, specs).select("sensor_id", "time").unionByName(control.select("sensor_id", "time"))
    episodes = (
        keys.withWatermark("time", LATENESS)
        .dropDuplicates(["sensor_id", "time"])
        .groupBy("sensor_id", F.session_window("time", apart).alias("s"))
        .agg(F.count(F.lit(1)).alias("alert_count"), F.min("time").alias("episode_start"), F.max("time").alias("episode_end"))
        .where((F.col("alert_count") >= min_count) & (F.col("sensor_id") != END_OF_STREAM_SENSOR))
        .select("sensor_id", "episode_start", "episode_end", "alert_count")
    )
    q1 = _file_sink(episodes, out, checkpoints + "/episodes")
    return _await([q0, q1])


def write_end_of_stream(spark: SparkSession, control_dir: str, at: datetime) -> None:
    """Append an end-of-stream marker row timed ``at`` to a control folder."""
    row = [(at, END_OF_STREAM_SENSOR, None, None, None, None, None)]
    spark.createDataFrame(row, SCHEMAS["sensor_readings"]).write.mode("append").parquet(control_dir)


# ----------------------------------------------------------------------------- status and balance


def run_sensor_status(spark: SparkSession, root: str, table: str, quarantine: str, checkpoints: str, future_after: datetime = FUTURE_AFTER) -> list[StreamingQuery]:
    """Keep the newest reading of each sensor; a late row replaces the status only if newer.

    The state is one row per sensor (no watermark needed: it does not grow with time)
    and each micro-batch publishes a new snapshot of the status table.
    """
    src = table_stream(spark, root, "sensor_readings")
    on_time, q0 = quarantine_future(src, quarantine, checkpoints + "/quarantine", future_after)
    best = on_time.groupBy("sensor_id").agg(F.max(F.struct("time", "value", "quality_flag", "reading_type")).alias("w"))
    latest = best.select("sensor_id", "w.time", "w.reading_type", "w.value", "w.quality_flag")

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = materialize(batch)  # used twice below; without this the readings would be aggregated again
        current = store.read_current(spark, table)
        merged = batch if current is None else store.upsert(current, batch, ["sensor_id"], check_keys=False)
        store.publish_version(merged, table)

    q1 = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoints + "/status")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    return _await([q0, q1])


BALANCE_SCHEMA = StructType(
    [StructField("hour", TimestampType())]
    + [StructField(c, DoubleType()) for c in ("demand_mw", "generation_mw", "surplus_mw")]
)
SIDE_SCHEMA = StructType(
    [
        StructField("hour", TimestampType()),
        StructField("feed", StringType()),
        StructField("key", StringType()),
        StructField("mean_mw", DoubleType()),
    ]
)
BALANCE_FEEDS = (
    ("power_generation", "station_id", "generation_mw", "generation"),
    ("power_demand", "region", "demand_mw", "demand"),
)


def run_generation_balance(
    spark: SparkSession, root: str, base: str, checkpoints: str, future_after: datetime = FUTURE_AFTER
) -> str:
    """Hourly generation against demand, updated as micro-batches of either feed arrive.

    Both feeds are unioned into one stream, each with its own two-hour watermark,
    and averaged per (feed, hour, station or region). Each micro-batch upserts the
    means it changed into a side table, then recomputes the balance of just the
    hours it touched from that table and upserts those rows.
    """
    balance, side = base + "/balance", base + "/means"
    inputs, quarantines = [], []
    for table, key, measure, name in BALANCE_FEEDS:
        on_time, q0 = quarantine_future(
            table_stream(spark, root, table), f"{base}/quarantine_{name}", f"{checkpoints}/quarantine_{name}", future_after
        )
        quarantines.append(q0)
        inputs.append(
            on_time.withWatermark("time", LATENESS).select(
                F.lit(name).alias("feed"), "time", F.col(key).alias("key"), F.col(measure).alias("mw")
            )
        )
    means = (
        inputs[0].unionByName(inputs[1])
        .groupBy("feed", F.window("time", "1 hour").alias("w"), "key")
        .agg(F.avg("mw").alias("mean_mw"))
        .select(F.col("w.start").alias("hour"), "feed", "key", "mean_mw")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        store.upsert_table(
            spark, side, batch, ["hour", "feed", "key"], "hour", SIDE_SCHEMA, f"{side}-staging/{batch_id}", check_keys=False
        )
        hours = bounded_broadcast(batch.select("hour").distinct())
        totals = (
            spark.read.parquet(side)
            .join(hours, "hour", "left_semi")
            .groupBy("hour")
            .agg(
                F.sum(F.when(F.col("feed") == "demand", F.col("mean_mw"))).alias("demand_mw"),
                F.sum(F.when(F.col("feed") == "generation", F.col("mean_mw"))).alias("generation_mw"),
            )
            .withColumn("surplus_mw", F.col("generation_mw") - F.col("demand_mw"))
        )
        store.upsert_table(
            spark, balance, totals, ["hour"], "hour", BALANCE_SCHEMA, f"{balance}-staging/{batch_id}", check_keys=False
        )

    q1 = (
        means.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoints}/balance")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    _await([*quarantines, q1])
    return balance
