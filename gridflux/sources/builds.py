"""Building several tables as one: readers see all tables of the old build or all of the new one.

A build is a folder of its own. Its manifest, the number of stored rows per table and day, is written last,
and only a build with a complete manifest counts. A build that dies half-way leaves the tables as they were.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.sources import store

MANIFEST = "layer string, table_name string, day date, row_count long"


@dataclass(frozen=True)
class LayerTable:
    """A table of one layer; ``time_col`` gives the UTC day under which a row is stored and counted."""

    layer: str
    name: str
    rows: DataFrame
    time_col: str
    cluster_by: Sequence[str] = ()


def _counted(spark: SparkSession, folder: str, table: LayerTable) -> DataFrame:
    """Stored rows per day, from the files themselves; only their row counts are read."""
    stored = store.read_written(spark, folder, f"{store.PARTITION_COLUMN} date")
    return stored.groupBy(F.col(store.PARTITION_COLUMN).alias("day")).count().select(
        F.lit(table.layer).alias("layer"), F.lit(table.name).alias("table_name"), "day",
        F.col("count").alias("row_count"),
    )


def publish_build(
    spark: SparkSession, lake: str, tables: Sequence[LayerTable], quarantine: Mapping[str, DataFrame]
) -> DataFrame:
    """Write all ``tables`` as a new build below ``lake``, each in ``<layer>/<name>``; returns the manifest.

    ``quarantine`` names rejected rows that are kept with the build, in ``quarantine/<name>``.
    """
    build = f"{lake.rstrip('/')}/{store.version_name()}"
    for name, rows in quarantine.items():
        rows.write.parquet(f"{build}/quarantine/{name}")
    counts = []
    for table in tables:
        folder = f"{build}/{table.layer}/{table.name}"
        store.write_partitioned(table.rows, folder, table.time_col, table.cluster_by, mode="error")
        counts.append(_counted(spark, folder, table))
    store.one_file(reduce(DataFrame.unionByName, counts)).write.parquet(f"{build}/manifest")
    return store.read_written(spark, f"{build}/manifest", MANIFEST)


def current_build(spark: SparkSession, lake: str) -> str | None:
    """Folder of the newest complete build, if there is one."""
    for name in reversed(store.list_dirs(spark, lake)):
        if store.path_exists(spark, f"{lake.rstrip('/')}/{name}/manifest/_SUCCESS"):
            return f"{lake.rstrip('/')}/{name}"
    return None


def read_layer_table(spark: SparkSession, lake: str, layer: str, name: str) -> DataFrame:
    """One table of the newest complete build, with its ``event_date``."""
    build = current_build(spark, lake)
    if build is None:
        raise FileNotFoundError(f"no complete build below {lake}")
    return spark.read.parquet(f"{build}/{layer}/{name}")
