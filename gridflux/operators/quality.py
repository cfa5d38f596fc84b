"""Table constraints (not-null, text widths) and referential checks against the station registry.

Spark's file readers drop NOT NULL and do not check ``varchar(n)`` widths, so
constraints are applied explicitly: every row gets the list of reasons it
breaks, accepted rows have none. Lengths count Unicode characters.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflux.operators.joins import bounded_broadcast

# Declared constraints of the raw readings table: required columns, then maximum text widths.
READINGS_NOT_NULL = ("time", "sensor_id", "reading_type")
READINGS_WIDTHS = (("sensor_id", 50), ("location", 100), ("reading_type", 50), ("unit", 20))

# Declared constraints of the raw generation table.
GENERATION_NOT_NULL = ("time", "station_id")
GENERATION_WIDTHS = (("station_id", 50), ("fuel_type", 50))


def reasons(not_null=READINGS_NOT_NULL, widths=READINGS_WIDTHS) -> Column:
    """Array of broken constraints, in declaration order: ``<col>_null`` then ``<col>_too_long``."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"{c}_null")) for c in not_null]
    checks += [F.when(F.length(F.col(c)) > n, F.lit(f"{c}_too_long")) for c, n in widths]
    return F.array_compact(F.array(*checks))


def conforms(not_null=READINGS_NOT_NULL, widths=READINGS_WIDTHS) -> Column:
    """True when a row breaks no constraint (NULL text is never too long)."""
    ok = F.lit(True)
    for c in not_null:
        ok = ok & F.col(c).isNotNull()
    for c, n in widths:
        ok = ok & F.coalesce(F.length(F.col(c)) <= n, F.lit(True))
    return ok


def conform(df: DataFrame, not_null=READINGS_NOT_NULL, widths=READINGS_WIDTHS) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected-with-``reasons``); each input row lands in exactly one."""
    tagged = df.withColumn("reasons", reasons(not_null, widths))
    ok = tagged.where(F.size("reasons") == 0).drop("reasons")
    bad = tagged.where(F.size("reasons") > 0)
    return ok, bad


def orphan_station_references(sources: Mapping[str, DataFrame], stations: DataFrame) -> DataFrame:
    """Per source, station ids it uses that the registry lacks (exact text), with row counts.

    Each source is aggregated to one row per station id before the anti-join,
    so the join only sees distinct ids.
    """
    registry = bounded_broadcast(stations.select("station_id").distinct())
    parts = [
        df.groupBy("station_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit(name))
        for name, df in sources.items()
    ]
    used = parts[0]
    for p in parts[1:]:
        used = used.unionByName(p)
    return used.join(registry, "station_id", "left_anti").select("source", "station_id", "rows")
