"""Carbon footprint of regional electricity use, with imports at the grid's average."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflux.functions.grid import hour_start, is_number, safe_ratio
from gridflux.operators.joins import bounded_broadcast


def regional_footprint(
    demand: DataFrame, generation: DataFrame, stations: DataFrame, factors: DataFrame
) -> DataFrame:
    """Per region and UTC hour with demand: energy used, own and imported energy, and tons emitted.

    A region first uses what its own stations generate, at their emissions per MWh, and imports the rest at
    those of all stations. Energy of fuels without a factor is left out. Tons are NULL when energy is
    imported and no station generates any.
    """
    per_station = generation.where(is_number("generation_mw")).groupBy(
        hour_start("time").alias("hour"), "station_id", "fuel_type"
    )
    energy = (
        per_station.agg(F.greatest(F.avg("generation_mw"), F.lit(0.0)).alias("mwh"))
        .join(bounded_broadcast(factors.select("fuel_type", "tons_per_mwh")), "fuel_type")
        .withColumn("tons", F.col("mwh") * F.col("tons_per_mwh"))
    )
    homes = bounded_broadcast(stations.select("station_id", "region"))
    regional = energy.join(homes, "station_id", "left").groupBy("hour", "region").agg(
        F.sum("mwh").alias("region_mwh"), F.sum("tons").alias("region_tons")
    )
    whole = regional.groupBy("hour").agg(
        F.sum("region_mwh").alias("grid_mwh"), F.sum("region_tons").alias("grid_tons")
    )
    used = demand.where(is_number("demand_mw")).groupBy("region", hour_start("time").alias("hour")).agg(
        F.avg("demand_mw").alias("demand_mwh")
    )
    own, imported = F.col("own_mwh"), F.col("imported_mwh")
    from_own = (F.col("demand_mwh") - imported) * F.col("region_tons") / own
    from_grid = imported * safe_ratio("grid_tons", "grid_mwh")
    return (
        used.join(regional, ["region", "hour"], "left").join(whole, "hour", "left")
        .withColumn("own_mwh", F.coalesce("region_mwh", F.lit(0.0)))
        .withColumn("imported_mwh", F.greatest(F.col("demand_mwh") - own, F.lit(0.0)))
        .select(
            "region", "hour", "demand_mwh", "own_mwh", "imported_mwh",
            (F.when(own > 0, from_own).otherwise(0.0) + F.when(imported > 0, from_grid).otherwise(0.0))
            .alias("tons"),
        )
    )
