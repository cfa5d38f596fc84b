"""Batch jobs over landed broker records: rejects, the unified feed, lag, publishing, retention."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.functions.grid import hour_start
from gridflux.sources import messages
from gridflux.session import run_dir, use_utc
from gridflux.sources.tables import scan_table

UTC = timezone.utc
RETENTION_AS_OF = datetime(2024, 1, 29, tzinfo=UTC)


def _records(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return scan_table(spark, root, "grid_messages")


def message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Broker records of the sensor and power topics that cannot be decoded, with a reason."""
    return messages.message_rejects(_records(spark, root))


def unified_feed(spark: SparkSession, root: str) -> DataFrame:
    """Decodable records of both topics, labelled by sensor id or station id."""
    return messages.unified_feed(_records(spark, root)).drop("timestamp")


def message_lag_percentiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Per topic and UTC hour of broker time: record count and approximate lag percentiles."""
    feed = messages.unified_feed(_records(spark, root))
    lag = (F.unix_micros("timestamp") - F.unix_micros("time")).cast("double") / 1e6
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (
        feed.groupBy("topic", hour_start("timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("topic", "hour", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def readings_message_publish(spark: SparkSession, root: str) -> DataFrame:
    """Encode every reading as a sensor-topic message and write them to a topic folder."""
    use_utc(spark)
    out = messages.encode_readings(scan_table(spark, root, "sensor_readings"))
    path = run_dir(spark, "readings_message_publish") + "/topic=" + messages.SENSOR_TOPIC
    out.write.parquet(path)
    return spark.read.parquet(path).select(
        F.lit(messages.SENSOR_TOPIC).alias("topic"), F.col("key").cast("binary").alias("key"), "value"
    )


def retention_sweep(spark: SparkSession, root: str, as_of: datetime = RETENTION_AS_OF) -> DataFrame:
    """Rewrite the landed records without expired ones (into a new folder) and return what is kept."""
    kept = messages.retention_filter(_records(spark, root), as_of)
    path = run_dir(spark, "retention_sweep") + "/grid_messages"
    kept.write.partitionBy("topic").parquet(path)
    return spark.read.schema(kept.schema).parquet(path).select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


RETENTION_SWEEP_SQL = """
SELECT * FROM grid_messages
WHERE CASE topic WHEN 'grid.sensor.readings' THEN timestamp >= TIMESTAMPTZ '2024-01-22 00:00:00+00'
                 WHEN 'grid.power.generation' THEN timestamp >= TIMESTAMPTZ '2024-01-22 00:00:00+00'
                 WHEN 'grid.power.demand' THEN timestamp >= TIMESTAMPTZ '2024-01-22 00:00:00+00'
                 WHEN 'grid.alerts' THEN timestamp >= TIMESTAMPTZ '2023-12-30 00:00:00+00'
                 ELSE true END
"""


def message_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Fields and JSON types that the messages of each topic really carry."""
    return messages.field_types(_records(spark, root))
