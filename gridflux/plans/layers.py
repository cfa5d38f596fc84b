"""The nightly build of the bronze, silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflux.models import forecast
from gridflux.operators import quality, sensors
from gridflux.plans import forecasts, grid
from gridflux.plans import sensors as sensor_jobs
from gridflux.session import run_dir, use_utc
from gridflux.sources.builds import LayerTable, publish_build
from gridflux.sources.tables import read_tables


def build_layers(spark: SparkSession, root: str, lake: str) -> DataFrame:
    """Build all layered tables from the feeds below ``root`` as one new build below ``lake``.

    Bronze holds the feeds as they landed, but for readings that break the table's constraints: those go to
    ``quarantine``. Silver holds cleaned readings and series without short gaps, gold what reports start
    from. Returns the manifest: layer, table_name, day and row_count.
    """
    readings, specs, prices, demand = read_tables(
        spark, root, "sensor_readings", "reading_specs", "market_prices", "power_demand"
    )
    accepted, rejected = quality.conform(readings)
    predicted = forecast.seasonal_forecast(spark, demand, "region", "demand_mw", forecasts.ORIGIN)
    by_sensor, by_station = ["sensor_id"], ["station_id"]
    return publish_build(
        spark,
        lake,
        [
            LayerTable("bronze", "sensor_readings", accepted, "time", by_sensor),
            LayerTable("bronze", "market_prices", prices, "time", ["node"]),
            LayerTable("silver", "validated_readings", sensors.validated_readings(readings, specs, quality.conforms()), "time", by_sensor),
            LayerTable("silver", "interpolated_gaps", sensors.gap_interpolation(readings), "bucket", by_sensor),
            LayerTable("gold", "hourly_station_stats", sensors.hourly_station_stats(readings), "hour", by_station),
            LayerTable("gold", "equipment_health", sensors.equipment_health(readings, specs), "day", by_station),
            LayerTable("gold", "demand_forecasts", predicted.withColumnRenamed("key", "region"), "target_time", ["region"]),
        ],
        {"sensor_readings": rejected},
    )


def layered_tables_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the layered tables; what each of them holds per day."""
    use_utc(spark)
    return build_layers(spark, root, run_dir(spark, "layered_tables_build"))


def _per_day(layer: str, table: str, rows: str, time: str) -> str:
    return f"""SELECT '{layer}' AS layer, '{table}' AS table_name, CAST({time} AS DATE) AS day, count(*)::BIGINT AS row_count
FROM ({rows}) GROUP BY 3"""


LAYERED_TABLES_BUILD_SQL = "\nUNION ALL\n".join(
    [
        _per_day("bronze", "sensor_readings", grid.READINGS_CONFORM_LOAD_SQL, "time"),
        _per_day("bronze", "market_prices", "FROM market_prices", "time"),
        _per_day("silver", "validated_readings", sensor_jobs.VALIDATED_READINGS_SQL, "time"),
        _per_day("silver", "interpolated_gaps", sensor_jobs.GAP_INTERPOLATION_SQL, "bucket"),
        _per_day("gold", "hourly_station_stats", sensor_jobs.HOURLY_STATION_STATS_SQL, "hour"),
        _per_day("gold", "equipment_health", sensor_jobs.EQUIPMENT_HEALTH_SQL, "day"),
        _per_day("gold", "demand_forecasts", forecasts.SEASONAL_DEMAND_FORECAST_SQL, "target_time"),
    ]
)
