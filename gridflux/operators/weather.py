"""Weather payloads: flattening, latest observation per region and the as-of join to demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflux.operators.sequence import asof_join

DEMAND_COLUMNS = ["time", "region", "demand_mw", "temperature_c", "forecast_demand_mw"]


def flatten_weather(payloads: DataFrame) -> DataFrame:
    """One row per element of each payload's region list; NULL or empty lists give no rows."""
    return payloads.select(
        "payload_id", F.col("timestamp").alias("time"), F.inline("regions")
    ).select("payload_id", "time", F.col("name").alias("region"), "temp_c", "wind_kph")


def latest_regional_weather(observations: DataFrame) -> DataFrame:
    """Per region name, the observation with the greatest time (ties: greatest payload_id)."""
    best = F.max(F.struct("time", "payload_id", "temp_c", "wind_kph")).alias("w")
    return observations.groupBy("region").agg(best).select(
        "region", "w.time", "w.payload_id", "w.temp_c", "w.wind_kph"
    )


def attach_weather(demand: DataFrame, observations: DataFrame, tolerance_minutes: int = 360) -> DataFrame:
    """As-of join: each demand row gets its region's latest observation at or before its time and
    no more than ``tolerance_minutes`` older (ties: greatest payload_id), else NULLs."""
    joined = asof_join(
        demand.select(*DEMAND_COLUMNS), observations, "region", "time", "time", ["temp_c", "wind_kph"],
        tolerance_minutes, tie="payload_id", matched_time="weather_time",
    )
    return joined.select(*DEMAND_COLUMNS, "weather_time", "temp_c", "wind_kph")
