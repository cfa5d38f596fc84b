"""The scheduled freshness checks as a live report.

A reading counts for the instants of the hour after it. The stream keeps one pair of counters per quarter
hour, which is all its state however many readings arrive; the counts of an instant are the sum of its
four quarters. There is no watermark, so a late reading corrects the instants that it belongs to, and the
counters live in the checkpoint, so a restart neither loses nor repeats any.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflux.functions.grid import MICROS_PER_MINUTE, flagged
from gridflux.sources import store

EVERY = timedelta(minutes=15)
LOOKBACK = timedelta(hours=1)


def _instant_after(every: timedelta) -> Column:
    """The first scheduled instant at or after a reading."""
    width = every // timedelta(minutes=1) * MICROS_PER_MINUTE
    micros = F.unix_micros("time")
    return F.timestamp_micros(micros + F.pmod(-micros, F.lit(width)))


def slot_counts(readings: DataFrame, every: timedelta = EVERY) -> DataFrame:
    """Readings and flagged readings between scheduled instants: slot (its end), check_0, check_1."""
    return readings.groupBy(_instant_after(every).alias("slot")).agg(
        F.count("*").alias("check_0"), F.count_if(flagged()).alias("check_1")
    )


def report(
    counts: DataFrame, first: datetime, last: datetime, every: timedelta = EVERY, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Both checks at every instant from ``first`` to ``last``: as_of, check, value (0 for silence)."""
    spans = lookback // every
    if spans * every != lookback:
        raise ValueError("the lookback must be a multiple of the schedule")
    step, back = F.lit(every), F.lit(lookback - every)
    instants = counts.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), step)).alias("as_of"))
    seen = counts.select(F.explode(F.sequence("slot", F.col("slot") + back, step)).alias("as_of"), "check_0", "check_1")
    sums = seen.groupBy("as_of").agg(F.sum("check_0").alias("check_0"), F.sum("check_1").alias("check_1"))
    return instants.join(sums, "as_of", "left").fillna(0).unpivot("as_of", ["check_0", "check_1"], "check", "value")


def run_quality_checks(
    readings: DataFrame, table: str, checkpoint: str, first: datetime, last: datetime
) -> DataFrame:
    """Keep the report at ``table`` up to date with a stream of readings; returns its newest version."""
    spark = readings.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        store.publish_version(store.one_file(report(batch, first, last)), table)

    query = (
        slot_counts(readings).writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if store.current_version(spark, table) is None:  # nothing has landed yet
        nothing = spark.createDataFrame([], "slot timestamp, check_0 long, check_1 long")
        store.publish_version(store.one_file(report(nothing, first, last)), table)
    return store.read_current(spark, table)
