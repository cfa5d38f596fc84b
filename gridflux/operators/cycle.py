"""The recurring load: new sensor messages into a lasting readings table, and their hours into the rollup.

A scheduler calls ``run_cycle`` as often as it likes with the broker records at hand. The readings table
is its own ledger: every stored row, accepted or rejected, names the partition and offset that it came
from, so a record is taken once however often it is offered, and one that lands late is still taken. Each
run adds one load, complete or not at all. Loads that the rollup does not hold yet, also those of a run
that died in between, are found by name, and exactly the hours that they touch are computed anew.
"""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from gridflux.functions.grid import hour_start
from gridflux.operators import quality, rollups
from gridflux.operators.joins import bounded_broadcast
from gridflux.session import materialize
from gridflux.sources import messages, store
from gridflux.sources.tables import HOURLY_AGGREGATES, SENSOR_READINGS

#: A taken record: the reading's columns, its place at the broker, and why it was rejected (else NULL).
LOADED = StructType(
    [
        *SENSOR_READINGS.fields,
        StructField("station_id", StringType()),
        StructField("source_partition", IntegerType()),
        StructField("source_offset", LongType()),
        StructField("landed_at", TimestampType()),
        StructField("reason", StringType()),
        StructField("accepted", BooleanType()),
        StructField("event_date", DateType()),
    ]
)
ROLLED_UP = StructType([StructField("name", StringType())])


def judged_messages(records: DataFrame) -> DataFrame:
    """Every sensor record as a row of ``LOADED``: decoded, and checked against the table's constraints."""
    rows = messages.decode(records, messages.SENSOR_TOPIC).select(
        *messages.sensor_fields(), F.col("timestamp").alias("landed_at"), "reason"
    )
    broken = F.array_join(quality.reasons(), ",")
    reason = F.coalesce("reason", F.when(broken != "", broken))
    return rows.withColumn("reason", reason).withColumns(
        {"accepted": F.col("reason").isNull(), "event_date": F.to_date("time")}
    ).select(*LOADED.fieldNames())


def load_new(records: DataFrame, as_of: datetime, readings_dir: str) -> str | None:
    """Take the sensor records stamped before ``as_of`` that no earlier load holds; the load's name, if any."""
    spark = records.sparkSession
    due = records.where((F.col("topic") == messages.SENSOR_TOPIC) & (F.col("timestamp") < F.lit(as_of)))
    oldest = due.agg(F.min("timestamp")).first()[0]
    if oldest is None:
        return None
    loads = store.committed_loads(spark, readings_dir)
    if loads:
        # A record keeps its stamp, so only loaded rows stamped since the oldest record on offer can be it.
        known = store.read_loads(spark, readings_dir, LOADED, loads).where(F.col("landed_at") >= F.lit(oldest))
        taken = known.select(F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"))
        due = due.join(taken, ["partition", "offset"], "left_anti")
    rows = materialize(judged_messages(due))  # decoded once, although sorting them for storage reads them twice
    if rows.isEmpty():
        return None
    rows = rows.repartitionByRange("accepted", "event_date", "sensor_id", "time")
    return store.append_load(rows, readings_dir, ["accepted", "event_date"])


def roll_up_loads(spark: SparkSession, readings_dir: str, rollup_dir: str, log_dir: str) -> None:
    """Bring every hour up to date that a load not yet rolled up has readings of."""
    done = {row["name"] for row in store.read_loads(spark, log_dir, ROLLED_UP).collect()}  # one row per load
    pending = [name for name in store.committed_loads(spark, readings_dir) if name not in done]
    if not pending:
        return
    accepted = F.col("accepted")
    hour = hour_start("time").alias("hour")
    fresh = store.read_loads(spark, readings_dir, LOADED, pending).where(accepted)
    touched = fresh.groupBy("event_date", hour).count().drop("count")
    days = [row[0] for row in touched.select("event_date").distinct().limit(store.BROADCAST_DATES + 1).collect()]
    rows = store.read_loads(spark, readings_dir, LOADED).where(accepted)
    if len(days) <= store.BROADCAST_DATES:
        rows = rows.where(F.col("event_date").isin(days))  # a partition filter: other days are not opened
    rows = rows.withColumn("hour", hour).join(bounded_broadcast(touched.select("hour")), "hour", "left_semi")
    updates = rollups.hourly_rollup(rows.drop("hour"))
    staging = f"{rollup_dir}-staging/{uuid4().hex}"
    store.upsert_table(
        spark, rollup_dir, updates, rollups.ROLLUP_KEYS, "hour", HOURLY_AGGREGATES, staging, check_keys=False
    )
    store.append_load(spark.createDataFrame([(name,) for name in pending], ROLLED_UP), log_dir)


def run_cycle(records: DataFrame, as_of: datetime, base: str) -> DataFrame:
    """One run over ``records`` (broker records from files or a batch read of a topic); returns the rollup.

    Below ``base`` lie ``sensor_readings`` (accepted and rejected rows, told apart by ``accepted`` and
    ``reason``), ``hourly_aggregates`` and ``rolled_up``, the log of loads. A repeated run changes
    nothing. One run at a time may write.
    """
    spark = records.sparkSession
    load_new(records, as_of, f"{base}/sensor_readings")
    rollup = f"{base}/hourly_aggregates"
    roll_up_loads(spark, f"{base}/sensor_readings", rollup, f"{base}/rolled_up")
    return store.read_written(spark, rollup, HOURLY_AGGREGATES)
