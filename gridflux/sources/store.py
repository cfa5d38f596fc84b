"""Writing and maintaining tables: partitioned appends, keyed upserts, versioned snapshots.

Three storage patterns cover every job in the library:

* ``write_partitioned`` appends rows to a Parquet table partitioned by UTC
  ``event_date``. Rows are range-partitioned on (date, cluster keys) first, so
  each task writes a contiguous key range: few files per date, balanced task
  sizes even when one key is hot, and files sorted for min/max skipping.
* ``upsert_table`` replaces the rows of matching keys and keeps all others.
  Only the date partitions that the updates touch are read and rewritten
  (dynamic partition overwrite), so its cost follows the update, not the table.
* ``publish_version`` writes a complete new snapshot into its own folder and
  readers always open the newest committed one, so they see the old or the new
  table, never a mix.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridflux.functions.grid import utc_day

BROADCAST_DATES = 100_000  # distinct dates an update may touch and still be listed literally

PARTITION_COLUMN = "event_date"


class DuplicateKeyError(ValueError):
    """Raised when an upsert's updates hold the same key more than once."""


def with_event_date(df: DataFrame, time_col: str | Column = "time") -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, utc_day(time_col))


def write_partitioned(
    df: DataFrame,
    path: str,
    time_col: str = "time",
    cluster_by: Sequence[str] = (),
    newest_first: bool = True,
    mode: str = "append",
) -> None:
    """Write ``df`` partitioned by the UTC date of ``time_col``.

    Within each file rows are ordered by ``cluster_by`` and then time (newest
    first by default), matching the access pattern "latest rows of a key".
    """
    if PARTITION_COLUMN not in df.columns:
        df = with_event_date(df, time_col)
    order_time = F.col(time_col).desc() if newest_first else F.col(time_col).asc()
    keys = [F.col(PARTITION_COLUMN), *[F.col(c) for c in cluster_by]]
    (
        df.repartitionByRange(*keys, order_time)  # time splits the day of a dense key
        .sortWithinPartitions(*keys, order_time)
        .write.mode(mode)
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        from pyspark.sql.types import DateType, StructField

        reader = reader.schema(StructType([*schema.fields, StructField(PARTITION_COLUMN, DateType())]))
    return reader.parquet(path)


# --------------------------------------------------------------------------- paths


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none when it is a file or missing."""
    jpath, fs = _hadoop_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath) if s.isDirectory())


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The columns ``schema`` of a table that a job wrote. One without rows may have no files, or no folder."""
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, path):
        return empty
    return spark.read.schema(empty.schema).parquet(path).select(*empty.columns)


# --------------------------------------------------------------------------- loads


def append_load(df: DataFrame, table_dir: str, partition_by: Sequence[str] = ()) -> str:
    """Append ``df`` to a lasting table as one load, in a folder of its own; returns the load's name.

    Spark adds ``_SUCCESS`` when all files are in place, and ``read_loads`` opens only folders that have
    it, so a run that died half-way has added nothing.
    """
    name = version_name()
    df.write.mode("error").partitionBy(*partition_by).parquet(f"{table_dir.rstrip('/')}/load={name}")
    return name


def committed_loads(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the complete loads of a table, oldest first."""
    names = [name for name in list_dirs(spark, table_dir) if name.startswith("load=")]
    return [n.removeprefix("load=") for n in names if path_exists(spark, f"{table_dir.rstrip('/')}/{n}/_SUCCESS")]


def read_loads(
    spark: SparkSession, table_dir: str, schema: StructType, loads: Sequence[str] | None = None
) -> DataFrame:
    """All complete loads of a table (or the named ones) as one DataFrame."""
    base = table_dir.rstrip("/")
    names = committed_loads(spark, base) if loads is None else loads
    if not names:
        return spark.createDataFrame([], schema)
    folders = [f"{base}/load={name}" for name in names]
    return spark.read.schema(schema).option("basePath", base).parquet(*folders).select(*schema.fieldNames())


# --------------------------------------------------------------------------- upsert


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Fail when a key occurs twice, as a relational upsert would."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        shown = {k: dup[0][k] for k in keys}
        raise DuplicateKeyError(f"updates hold key {shown} {dup[0]['count']} times")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str], check_keys: bool = True) -> DataFrame:
    """Target rows whose key is not in updates, plus every update row.

    An update replaces all measures of the target row with its key; new keys
    are inserted; other rows stay. Keys compare with SQL equality, so a NULL
    key never conflicts. Duplicate update keys raise ``DuplicateKeyError``.
    """
    if check_keys:
        assert_unique_keys(updates, keys)
    updates = updates.select(*target.columns)
    kept = target.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates)


def upsert_table(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    schema: StructType,
    staging_dir: str,
    check_keys: bool = True,
) -> DataFrame:
    """Upsert ``updates`` into the Parquet table at ``path`` (partitioned by event_date).

    A missing table counts as empty. The touched date partitions are merged,
    staged durably under ``staging_dir`` (the merge reads the table it
    replaces) and then swapped in with dynamic partition overwrite; untouched
    dates are never read or written. Running it again with the same updates
    leaves the table unchanged. ``check_keys=False`` skips the duplicate-key check
    for updates that are unique by construction (one row per aggregation group).
    """
    from gridflux.session import materialize

    # The updates feed the touched-date filter, the anti-join and the union: compute them once.
    updates = materialize(with_event_date(updates.select(*schema.fieldNames()), time_col))
    if check_keys:
        assert_unique_keys(updates, keys)
    if path_exists(spark, path):
        current = read_partitioned(spark, path, schema)
        touched = updates.select(PARTITION_COLUMN).distinct()
        dates = [r[0] for r in touched.limit(BROADCAST_DATES + 1).collect()]
        if len(dates) <= BROADCAST_DATES:
            # A literal date list is a partition filter: untouched date folders are never listed or read.
            current = current.where(F.col(PARTITION_COLUMN).isin(dates))
        else:
            current = current.join(touched, PARTITION_COLUMN, "left_semi")
    else:
        current = spark.createDataFrame([], updates.schema)
    merged = upsert(current, updates, [*keys, PARTITION_COLUMN], check_keys=False)
    merged.write.mode("overwrite").parquet(staging_dir)
    staged = spark.read.parquet(staging_dir)
    ordered = [F.col(PARTITION_COLUMN), *[F.col(k) for k in keys]]
    (
        staged.repartitionByRange(*ordered)
        .sortWithinPartitions(*ordered)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")  # replace only the dates present in ``staged``
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )
    return read_partitioned(spark, path, schema).drop(PARTITION_COLUMN)


# --------------------------------------------------------------------------- snapshots


def version_name() -> str:
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def one_file(df: DataFrame) -> DataFrame:
    """``df``, a small result, as one partition and so one file.

    The rows are shuffled: ``coalesce`` would run every part of the joins and sums before it in a single
    task, which then holds the buffers of all of them.
    """
    return df.repartition(1)


def publish_version(df: DataFrame, table_dir: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new complete snapshot below ``table_dir`` and return its folder.

    Spark writes ``_SUCCESS`` only when the job commits, and readers pick the
    newest folder holding it, so a reader never sees a half-written version.
    """
    folder = f"{table_dir.rstrip('/')}/{version_name()}"
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    for name in reversed(list_dirs(spark, table_dir)):
        folder = f"{table_dir.rstrip('/')}/{name}"
        if name.startswith("v") and path_exists(spark, folder + "/_SUCCESS"):
            return folder
    return None


def read_current(spark: SparkSession, table_dir: str, schema: StructType | None = None) -> DataFrame | None:
    folder = current_version(spark, table_dir)
    if folder is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(folder)
