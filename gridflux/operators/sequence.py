"""Ordered per-key computations that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key)`` sends all rows of a key to one task. A
single grid-frequency sensor can hold a tenth of all readings, so every
operator here partitions by ``(key, chunk)`` instead, where ``chunk`` is a
coarse function of the ordering (for example the UTC hour of ``time``), and
stitches chunk boundaries through a per-(key, chunk) summary table. That
summary has one row per key and chunk, so its own per-key window is small.

* ``previous_row``   the previous entry of each row in key order (lag across chunks)
* ``running_total``  a cumulative sum across chunks (run ids, positions)
* ``trailing_rows``  statistics over the previous ``n`` entries (fixed-size blocks
                     with an ``n``-row overlap, positions from ``running_total``)
* ``with_time_context``  copies rows near a chunk boundary into the next chunk, for
                     windows bounded in time (trailing 24 hours, as-of within 6 hours)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflux.functions.grid import MICROS_PER_MINUTE, col


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: str,
    carry: Sequence[str],
    out: str = "prev",
) -> DataFrame:
    """Add struct column ``out`` holding ``carry`` of the previous row in ``order`` within ``keys``.

    ``chunk`` must be a column that never decreases along ``order`` (e.g. the
    hour of the first order column). The first row of a chunk takes the last
    row of the nearest earlier non-empty chunk of its key; the first row of a
    key gets NULL. ``order`` should be total; rows tied on it are taken in an
    arbitrary order, which is harmless only when they carry equal values.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    inner = Window.partitionBy(*keys, chunk).orderBy(*order)
    with_lag = df.withColumn(out, F.lag(F.struct(*carry)).over(inner))
    ordered = [F.col(o).alias(f"_o{i}") for i, o in enumerate(order)]
    carried = [F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)]
    lasts = df.groupBy(*keys, chunk).agg(F.max(F.struct(*ordered, *carried)).alias("_last"))
    lasts = lasts.withColumn(
        "_carried", F.lag(F.struct(*[F.col(f"_last._c{i}").alias(c) for i, c in enumerate(carry)])).over(
            Window.partitionBy(*keys).orderBy(chunk)
        )
    ).select(*keys, chunk, "_carried")
    joined = with_lag.join(lasts, [*keys, chunk], "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_carried"))).drop("_carried")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: str,
    amount: str | Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over all rows of the key up to and including this one."""
    keys, order = list(keys), list(order)
    df = df.withColumn("_amount", F.coalesce(col(amount).cast("long"), F.lit(0)))
    inner = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_within", F.sum("_amount").over(inner))
    totals = df.groupBy(*keys, chunk).agg(F.sum("_amount").alias("_chunk_total"))
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_offset", F.coalesce(F.sum("_chunk_total").over(before), F.lit(0))).select(
        *keys, chunk, "_offset"
    )
    return (
        df.join(totals, [*keys, chunk], "left")
        .withColumn(out, F.col("_within") + F.col("_offset"))
        .drop("_amount", "_within", "_offset")
    )


def trailing_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: str,
    value: str,
    n: int,
    block_size: int = 1_000_000,
) -> DataFrame:
    """Add ``prev_count``, ``prev_mean`` and ``prev_sd`` over the ``n`` entries before each row.

    Equal entries have exactly their value as mean and 0 as deviation, without rounding.

    Positions come from ``running_total``; entries are cut into blocks of
    ``block_size`` and the last ``n`` entries of each block are copied into the
    next, so one window task never holds more than ``block_size + n`` rows.
    """
    if block_size <= n:
        raise ValueError("block_size must exceed n")
    keys = list(keys)
    df = running_total(df, keys, order, chunk, F.lit(1), "_pos")
    df = df.withColumn("_block", F.floor((F.col("_pos") - 1) / block_size)).withColumn("_ctx", F.lit(False))
    tail = (
        df.where((F.col("_pos") - 1) % block_size >= block_size - n)
        .withColumn("_block", F.col("_block") + 1)
        .withColumn("_ctx", F.lit(True))
    )
    both = df.unionByName(tail)
    w = Window.partitionBy(*keys, "_block").orderBy("_pos").rowsBetween(-n, -1)
    return (
        both.withColumn("prev_count", F.count(value).over(w))
        .withColumn("_same", F.min(value).over(w) == F.max(value).over(w))
        .withColumn("prev_mean", F.when(F.col("_same"), F.min(value).over(w)).otherwise(F.avg(value).over(w)))
        .withColumn(
            "prev_sd",
            F.when(F.col("_same") & (F.col("prev_count") > 1), F.lit(0.0)).otherwise(F.stddev_samp(value).over(w)),
        )
        .where(~F.col("_ctx"))
        .drop("_pos", "_block", "_ctx", "_same")
    )


def day_chunk(ts: str | Column) -> Column:
    """Whole days since the epoch, a chunk column for time-bounded windows."""
    return F.floor(F.unix_micros(col(ts)) / (24 * 60 * MICROS_PER_MINUTE)).cast("long")


def time_chunk(ts: str | Column, minutes: int) -> Column:
    """Whole ``minutes``-wide periods since the epoch, a chunk column for ordered per-key stitching.

    The width bounds the rows one window task holds for the densest key: about that
    key's rows per period. Narrower chunks cost a larger (but small) summary table.
    """
    return F.floor(F.unix_micros(col(ts)) / (minutes * MICROS_PER_MINUTE)).cast("long")


def hour_chunk(ts: str | Column) -> Column:
    """Whole hours since the epoch, a chunk column for ordered per-key stitching."""
    return time_chunk(ts, 60)


def with_time_context(df: DataFrame, ts: str, lookback_minutes: int, chunk_minutes: int = 24 * 60) -> DataFrame:
    """Assign rows to time chunks (column ``_chunk``) and copy every row whose time lies
    within ``lookback_minutes`` of the next chunk's start into that chunk too
    (``_ctx`` true). A window over ``(key, _chunk)`` then sees everything it needs
    for a lookback up to ``chunk_minutes`` long."""
    if lookback_minutes > chunk_minutes:
        raise ValueError("lookback longer than a chunk")
    width = chunk_minutes * MICROS_PER_MINUTE
    micros = F.unix_micros(F.col(ts))
    base = df.withColumn("_chunk", F.floor(micros / width).cast("long")).withColumn("_ctx", F.lit(False))
    next_start = (F.col("_chunk") + 1) * width
    copies = (
        base.where(next_start - micros <= lookback_minutes * MICROS_PER_MINUTE)
        .withColumn("_chunk", F.col("_chunk") + 1)
        .withColumn("_ctx", F.lit(True))
    )
    return base.unionByName(copies)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    payload: Sequence[str],
    tolerance_minutes: int,
    tie: str | None = None,
    matched_time: str = "matched_time",
) -> DataFrame:
    """For each left row, the right row of the same ``key`` with the greatest ``right_time`` at or
    before ``left_time`` and at most ``tolerance_minutes`` older (ties: greatest ``tie``).

    Left rows are kept whole (repeats included) and gain ``payload`` and ``matched_time``
    columns, NULL when nothing qualifies. Both sides are unioned and ordered per
    (key, day); right rows from the last ``tolerance_minutes`` of a day are copied
    into the next day, so no task holds a key's whole history and no pairs form.
    """
    lcols = left.columns
    l_struct = F.struct(*[F.col(c) for c in lcols])
    r_struct = F.struct(F.col(right_time).alias(matched_time), *[F.col(c) for c in payload])
    l_type = left.select(l_struct.alias("s")).schema["s"].dataType
    r_type = right.select(r_struct.alias("s")).schema["s"].dataType
    tie_col = (F.col(tie) if tie else F.lit(None)).cast("double")
    rows_r = right.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(right_time).alias("_t"), F.lit(0).alias("_kind"), tie_col.alias("_tie"),
        F.lit(None).cast(l_type).alias("_l"), r_struct.alias("_r"),
    )
    rows_r = with_time_context(rows_r, "_t", tolerance_minutes)
    rows_l = left.select(
        F.col(key).alias("_key"), F.col(left_time).alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast("double").alias("_tie"),
        l_struct.alias("_l"), F.lit(None).cast(r_type).alias("_r"),
    ).withColumn("_chunk", day_chunk("_t")).withColumn("_ctx", F.lit(False))
    w = Window.partitionBy("_key", "_chunk").orderBy("_t", "_kind", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    picked = (
        rows_r.unionByName(rows_l)
        .withColumn("_pick", F.last("_r", ignorenulls=True).over(w))
        .where(F.col("_kind") == 1)
    )
    fresh = F.col(f"_pick.{matched_time}") >= F.col("_t") - F.make_dt_interval(mins=F.lit(tolerance_minutes))
    return picked.select(
        *[F.col(f"_l.{c}").alias(c) for c in lcols],
        *[F.when(fresh, F.col(f"_pick.{c}")).alias(c) for c in [matched_time, *payload]],
    )
