"""Declared schemas of the grid tables and typed, time-bounded scans.

Every table is read with its declared schema, never an inferred one, so a
file written with a different physical type fails loudly instead of
silently changing the meaning of a column.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SENSOR_READINGS = _schema(
    ("time", TimestampType()),
    ("sensor_id", StringType()),
    ("location", StringType()),
    ("reading_type", StringType()),
    ("value", DoubleType()),
    ("unit", StringType()),
    ("quality_flag", IntegerType()),
)

GRID_STATIONS = _schema(
    ("station_id", StringType()),
    ("station_name", StringType()),
    ("station_type", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("capacity_mw", DoubleType()),
    ("region", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

STATION_UPDATES = _schema(
    ("station_id", StringType()),
    ("station_name", StringType()),
    ("station_type", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("capacity_mw", DoubleType()),
    ("region", StringType()),
    ("changed_at", TimestampType()),
)

POWER_GENERATION = _schema(
    ("time", TimestampType()),
    ("station_id", StringType()),
    ("generation_mw", DoubleType()),
    ("capacity_factor", DoubleType()),
    ("fuel_type", StringType()),
    ("emissions_tons", DoubleType()),
)

POWER_DEMAND = _schema(
    ("time", TimestampType()),
    ("region", StringType()),
    ("demand_mw", DoubleType()),
    ("temperature_c", DoubleType()),
    ("forecast_demand_mw", DoubleType()),
)

WEATHER_REGION = _schema(
    ("name", StringType()),
    ("temp_c", DoubleType()),
    ("wind_kph", DoubleType()),
)

WEATHER_PAYLOADS = _schema(
    ("payload_id", LongType()),
    ("timestamp", TimestampType()),
    ("regions", ArrayType(WEATHER_REGION, True)),
)

GRID_MESSAGES = _schema(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

OUTAGE_RECORDS = _schema(
    ("outage_id", LongType()),
    ("station_id", StringType()),
    ("started_at", TimestampType()),
    ("ended_at", TimestampType()),
    ("cause", StringType()),
)

MARKET_PRICES = _schema(
    ("time", TimestampType()),
    ("node", StringType()),
    ("price_per_mwh", DoubleType()),
)

GENERATION_COSTS = _schema(
    ("station_id", StringType()),
    ("effective_from", TimestampType()),
    ("cost_per_mwh", DoubleType()),
)

EMISSION_FACTORS = _schema(
    ("fuel_type", StringType()),
    ("tons_per_mwh", DoubleType()),
)

READING_SPECS = _schema(
    ("reading_type", StringType()),
    ("unit", StringType()),
    ("base", DecimalType(12, 4)),
    ("tolerance", DecimalType(12, 4)),
)

HOURLY_AGGREGATES = _schema(
    ("hour", TimestampType()),
    ("sensor_id", StringType()),
    ("reading_type", StringType()),
    ("avg_value", DoubleType()),
    ("min_value", DoubleType()),
    ("max_value", DoubleType()),
    ("reading_count", LongType()),
)

REGION_TIME_ZONES = _schema(
    ("region", StringType()),
    ("time_zone", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "sensor_readings": SENSOR_READINGS,
    "grid_stations": GRID_STATIONS,
    "station_updates": STATION_UPDATES,
    "power_generation": POWER_GENERATION,
    "power_demand": POWER_DEMAND,
    "weather_payloads": WEATHER_PAYLOADS,
    "grid_messages": GRID_MESSAGES,
    "outage_records": OUTAGE_RECORDS,
    "market_prices": MARKET_PRICES,
    "generation_costs": GENERATION_COSTS,
    "emission_factors": EMISSION_FACTORS,
    "reading_specs": READING_SPECS,
    "region_time_zones": REGION_TIME_ZONES,
}

# The event-time column of each time-series table, used by time-bounded scans.
TIME_COLUMNS: dict[str, str] = {
    "sensor_readings": "time",
    "power_generation": "time",
    "power_demand": "time",
    "market_prices": "time",
    "weather_payloads": "timestamp",
    "grid_messages": "timestamp",
    "outage_records": "started_at",
    "station_updates": "changed_at",
}


def table_path(root: str, table: str) -> str:
    """Location of a landed table below a data root: ``<root>/<table>.parquet``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def _instant(value: datetime | str) -> Column:
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value).cast(TimestampType())


def scan_table(
    spark: SparkSession,
    root: str,
    table: str,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
    partitioned: bool | None = None,
) -> DataFrame:
    """Typed scan of one table, optionally bounded to ``[start, end)`` on its time column.

    The bounds are literals, so Catalyst pushes them into the Parquet reader
    as row-group filters. When the table is a folder partitioned by UTC
    ``event_date`` (as ``store.write_partitioned`` writes it), which a bounded scan
    finds out by itself, the bounds are also applied to that column, so whole date
    folders are pruned before any file is opened.
    """
    from gridflux.sources.store import list_dirs

    schema = SCHEMAS[table]
    bounded = start is not None or end is not None
    if partitioned is None:
        partitioned = bounded and any(
            name.startswith("event_date=") for name in list_dirs(spark, table_path(root, table))
        )
    if partitioned:
        schema = StructType([*schema.fields, StructField("event_date", DateType())])
    df = spark.read.schema(schema).parquet(table_path(root, table))
    if not bounded:
        return df
    time_col = F.col(TIME_COLUMNS[table])
    if start is not None:
        df = df.where(time_col >= _instant(start))
        if partitioned:
            df = df.where(F.col("event_date") >= F.to_date(_instant(start)))
    if end is not None:
        df = df.where(time_col < _instant(end))
        if partitioned:
            df = df.where(F.col("event_date") <= F.to_date(_instant(end)))
    return df.select(*SCHEMAS[table].fieldNames())


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Typed scans of several whole tables, in the order named."""
    return [scan_table(spark, root, name) for name in names]
