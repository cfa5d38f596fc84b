"""Operators over raw sensor readings: station rollups, band checks, enrichment and data quality."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, TimestampType

from gridflux.functions.grid import (
    band_bounds,
    bucket_start,
    flagged,
    hour_start,
    is_number,
    minutes_between,
    normalized_type,
    sensor_of,
    station_of,
    utc_day,
)
from gridflux.operators.joins import bounded_broadcast
from gridflux.operators.sequence import previous_row, running_total, time_chunk, trailing_rows

# Width of the time chunks ordered per-sensor passes work in (see ``sequence.time_chunk``).
CHUNK_MINUTES = 15

READING_COLUMNS = ["time", "sensor_id", "location", "reading_type", "value", "unit", "quality_flag"]


def hourly_station_stats(readings: DataFrame) -> DataFrame:
    """Per UTC hour, real station and normalised type: avg/min/max/stddev of numeric values,
    the count of all rows and of flagged rows."""
    v = F.when(is_number("value"), F.col("value"))
    return readings.groupBy(
        hour_start("time").alias("hour"),
        station_of("sensor_id").alias("station_id"),
        normalized_type("reading_type").alias("reading_type"),
    ).agg(
        F.avg(v).alias("avg_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.stddev_samp(v).alias("stddev_value"),
        F.count(F.lit(1)).alias("reading_count"),
        F.count_if(flagged()).alias("flagged_count"),
    )


def spec_bands(specs: DataFrame) -> DataFrame:
    """Specs with exact band edges: base ± tolerance in decimal, then taken as doubles."""
    lo, hi = band_bounds("base", "tolerance")
    return specs.select(
        F.col("reading_type").alias("_spec_type"),
        F.col("base").cast(DoubleType()).alias("_base"),
        lo.alias("_lo"),
        hi.alias("_hi"),
        (F.col("base") + F.col("tolerance") / 2).cast(DoubleType()).alias("_hot"),
    )


def with_spec(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Left-join each reading to the spec of its normalised type (specs are a small fixed table)."""
    bands = bounded_broadcast(spec_bands(specs))
    return readings.withColumn("_ntype", normalized_type("reading_type")).join(
        bands, F.col("_ntype") == F.col("_spec_type"), "left"
    )


def range_flags(df: DataFrame) -> DataFrame:
    """Add ``deviation`` and ``out_of_range`` to rows carrying spec columns (see ``with_spec``).

    A value on a band edge is in range; NaN is out of range (Spark orders NaN
    above every number) with NaN deviation; NULL value or no spec gives NULLs.
    """
    known = F.col("value").isNotNull() & F.col("_spec_type").isNotNull()
    return df.withColumn("deviation", F.when(known, F.col("value") - F.col("_base"))).withColumn(
        "out_of_range", F.when(known, (F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi")))
    )


def reading_range_check(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Every reading with its deviation from the rated base and whether it leaves the band."""
    return range_flags(with_spec(readings, specs)).select(
        "time", "sensor_id", "reading_type", "value", "quality_flag", "deviation", "out_of_range"
    )


def detector_scorecard(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """How well the range check and the control chart find what the sensors flag themselves, per reading type.

    Scored are instants, that is distinct (sensor_id, time) pairs, so copies of a reading weigh nothing. An
    instant counts for a detector that gave it a verdict. Both detectors' verdicts are grouped together by
    instant, without joining them."""
    checked = range_flags(with_spec(readings, specs)).select(
        "sensor_id", "time", F.col("_ntype").alias("reading_type"), flagged().alias("flagged"),
        F.col("out_of_range").alias("range"), F.lit(None).cast("boolean").alias("control_chart"),
    )
    charted = control_chart(readings).select("sensor_id", "time", F.col("out_of_control").alias("control_chart"))
    instants = checked.unionByName(charted, allowMissingColumns=True).groupBy("sensor_id", "time").agg(
        F.min("reading_type").alias("reading_type"),
        *[F.max(name).alias(name) for name in ("flagged", "range", "control_chart")],
    )
    judged = instants.unpivot(["reading_type", "flagged"], ["range", "control_chart"], "detector", "verdict")
    hit = F.col("flagged") & F.col("verdict")
    return (
        judged.where("verdict is not null").groupBy("detector", "reading_type")
        .agg(
            F.count("*").alias("judged"), F.count_if("flagged").alias("flagged"),
            F.count_if("verdict").alias("detected"), F.count_if(hit).alias("hits"),
        )
        .withColumn("precision", F.try_divide("hits", "detected"))
        .withColumn("recall", F.try_divide("hits", "flagged"))
    )


def anomaly_rate_daily(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Per station and UTC day: rows, flagged, out of range, either, and the anomalous share."""
    checked = range_flags(with_spec(readings, specs))
    oor = F.coalesce(F.col("out_of_range"), F.lit(False))
    return (
        checked.groupBy(station_of("sensor_id").alias("station_id"), utc_day("time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(flagged()).alias("flagged"),
            F.count_if(oor).alias("out_of_range"),
            F.count_if(flagged() | oor).alias("anomalous"),
        )
        .withColumn("rate", F.col("anomalous") / F.col("readings"))
    )


def station_enrichment(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Every reading with name, type, capacity and region of its station (NULL when unregistered)."""
    dim = bounded_broadcast(
        stations.select("station_id", "station_name", "station_type", "capacity_mw", "region")
    )
    return readings.withColumn("station_id", station_of("sensor_id")).join(dim, "station_id", "left").select(
        *READING_COLUMNS, "station_id", "station_name", "station_type", "capacity_mw", "region"
    )


def silent_sensors(
    readings: DataFrame,
    stations: DataFrame,
    specs: DataFrame,
    as_of: datetime,
    lookback: timedelta,
) -> DataFrame:
    """Registered (station, spec type) pairs whose expected sensor sent nothing in ``(as_of - lookback, as_of]``.

    The expected set is every station times every spec type; specs are a small
    fixed table, so their types are expanded inline per station row.
    """
    types = [r[0] for r in specs.select("reading_type").distinct().limit(10_001).collect()]
    if len(types) > 10_000:
        raise ValueError("reading_specs is not a small lookup table")
    expected = (
        stations.select("station_id")
        .distinct()
        .withColumn("reading_type", F.explode(F.array(*[F.lit(t) for t in sorted(types)])))
        .withColumn("sensor_id", sensor_of("station_id", "reading_type"))
    )
    lo = F.lit(as_of - lookback).cast(TimestampType())
    hi = F.lit(as_of).cast(TimestampType())
    heard = readings.where((F.col("time") > lo) & (F.col("time") <= hi)).select("sensor_id").distinct()
    return expected.join(heard, "sensor_id", "left_anti").select("station_id", "reading_type", "sensor_id")


def latest_per_sensor(readings: DataFrame, as_of: datetime) -> DataFrame:
    """The newest reading of each sensor at or before ``as_of``.

    One aggregate of ``max(struct(time, value, quality_flag, ...))``: struct order
    compares field by field with NULL lowest and NaN highest, which is exactly the
    tie-break wanted, and the aggregate combines map-side so a hot sensor costs
    nothing extra.
    """
    best = F.max(F.struct("time", "value", "quality_flag", "reading_type")).alias("w")
    return (
        readings.where(F.col("time") <= F.lit(as_of).cast(TimestampType()))
        .groupBy("sensor_id")
        .agg(best)
        .select("sensor_id", "w.time", "w.reading_type", "w.value", "w.quality_flag")
    )


def sensor_completeness_daily(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day: rows, the number of 15-minute slots with a row, and that share of 96."""
    slots = readings.groupBy(
        "sensor_id", utc_day("time").alias("day"), bucket_start("time", 15).alias("slot")
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        slots.groupBy("sensor_id", "day")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).cast(IntegerType()).alias("present_slots"))
        .withColumn("completeness", F.col("present_slots") / F.lit(96.0))
    )


def duplicate_reading_report(readings: DataFrame) -> DataFrame:
    """Per sensor: rows, exact repeats (rows minus distinct rows) and instants with conflicting rows.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN, which is the
    notion of "exact repeat" wanted here.
    """
    variants = readings.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_instant = variants.groupBy("sensor_id", "time").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("variants")
    )
    return (
        per_instant.groupBy("sensor_id")
        .agg(
            F.sum("rows").alias("rows"),
            (F.sum("rows") - F.sum("variants")).alias("exact_repeats"),
            F.count_if(F.col("variants") >= 2).alias("conflicting_keys"),
        )
        .where((F.col("exact_repeats") > 0) | (F.col("conflicting_keys") > 0))
    )


def distinct_active_sensors_hourly(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour: exact row count and a HyperLogLog++ estimate of distinct sensors."""
    return readings.groupBy(hour_start("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("sensor_id", rsd).cast(LongType()).alias("approx_sensors"),
    )


def reading_quantiles_daily(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per sensor and UTC day: exact count and approximate 5th, 50th and 95th percentiles.

    ``percentile_approx`` is a mergeable sketch with rank error at most n / accuracy,
    and it returns values that occur in the data.
    """
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    return (
        readings.where(is_number("value"))
        .groupBy("sensor_id", utc_day("time").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("sensor_id", "day", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))
    )


def feed_gap_report(
    readings: DataFrame, min_gap: timedelta = timedelta(hours=1), chunk_minutes: int = CHUNK_MINUTES
) -> DataFrame:
    """Every silence longer than ``min_gap`` between consecutive distinct reading times of a sensor."""
    times = readings.select("sensor_id", "time").distinct().withColumn("_chunk", time_chunk("time", chunk_minutes))
    with_prev = previous_row(times, ["sensor_id"], ["time"], "_chunk", ["time"])
    gap = minutes_between("time", "prev.time")
    return (
        with_prev.where(F.col("prev").isNotNull())
        .select(
            "sensor_id",
            F.col("prev.time").alias("gap_start"),
            F.col("time").alias("gap_end"),
            gap.alias("gap_minutes"),
        )
        .where(F.col("gap_minutes") > min_gap.total_seconds() / 60.0)
    )


def control_chart(
    readings: DataFrame, n: int = 20, k: float = 3.0, block_size: int = 1_000_000, chunk_minutes: int = CHUNK_MINUTES
) -> DataFrame:
    """Statistical process control: compare each value with the mean and sample deviation of the
    sensor's ``n`` previous numeric values; no decision until ``n`` exist."""
    entries = readings.where(is_number("value")).select("sensor_id", "time", "value").withColumn(
        "_chunk", time_chunk("time", chunk_minutes)
    )
    stats = trailing_rows(entries, ["sensor_id"], ["time", "value"], "_chunk", "value", n, block_size)
    full = F.col("prev_count") >= n
    mean_prev = F.when(full, F.col("prev_mean"))
    sd_prev = F.when(full, F.col("prev_sd"))
    return stats.select(
        "sensor_id",
        "time",
        "value",
        mean_prev.alias("mean_prev"),
        sd_prev.alias("sd_prev"),
        F.when(full, F.abs(F.col("value") - F.col("prev_mean")) > F.lit(k) * F.col("prev_sd")).alias(
            "out_of_control"
        ),
    )


def trend_runs(readings: DataFrame, min_len: int = 4, chunk_minutes: int = CHUNK_MINUTES) -> DataFrame:
    """Maximal rising, falling or flat runs in each sensor's numeric series (repeated rows once).

    Entries are ordered by time and value, then by the remaining columns: rows tied on
    time and value differ elsewhere once exact repeats are gone, so the order is total
    and every pass below sees the same sequence.
    """
    order = ["time", "value", "location", "reading_type", "unit", "quality_flag"]
    entries = (
        readings.where(is_number("value"))
        .dropDuplicates(READING_COLUMNS)
        .select("sensor_id", *order)
        .withColumn("_chunk", time_chunk("time", chunk_minutes))
    )
    steps = previous_row(entries, ["sensor_id"], order, "_chunk", ["time", "value"]).where(F.col("prev").isNotNull())
    steps = steps.withColumn(
        "direction",
        F.when(F.col("value") > F.col("prev.value"), "rising")
        .when(F.col("value") < F.col("prev.value"), "falling")
        .otherwise("flat"),
    )
    steps = previous_row(steps, ["sensor_id"], order, "_chunk", ["direction"], out="prev_step")
    starts = F.col("prev_step").isNull() | (F.col("prev_step.direction") != F.col("direction"))
    steps = running_total(steps, ["sensor_id"], order, "_chunk", starts.cast("int"), "_run")
    return (
        steps.groupBy("sensor_id", "_run")
        .agg(
            F.first("direction").alias("direction"),
            F.min("prev.time").alias("start_time"),
            F.max("time").alias("end_time"),
            (F.count(F.lit(1)) + 1).alias("length"),
        )
        .where(F.col("length") >= min_len)
        .select("sensor_id", "direction", "start_time", "end_time", "length")
    )


def frequency_excursions(
    readings: DataFrame, specs: DataFrame, min_len: int = 3, chunk_minutes: int = CHUNK_MINUTES
) -> DataFrame:
    """Runs of at least ``min_len`` consecutive out-of-band frequency readings per sensor.

    Entries are ordered by time and value, then by the remaining columns, a total
    order once exact repeats are dropped, so the lag and run-id passes agree.
    """
    order = ["time", "value", "location", "reading_type", "unit", "quality_flag"]
    freq = (
        readings.where((normalized_type("reading_type") == "frequency") & is_number("value"))
        .dropDuplicates(READING_COLUMNS)
    )
    checked = range_flags(with_spec(freq, specs)).select(
        "sensor_id", *order, F.coalesce("out_of_range", F.lit(False)).alias("oob"),
        F.abs(F.col("value") - F.col("_base")).alias("abs_dev"),
    ).withColumn("_chunk", time_chunk("time", chunk_minutes))
    with_prev = previous_row(checked, ["sensor_id"], order, "_chunk", ["oob"])
    starts = F.col("oob") & (F.col("prev").isNull() | ~F.col("prev.oob"))
    runs = running_total(with_prev, ["sensor_id"], order, "_chunk", starts.cast("int"), "_run")
    return (
        runs.where("oob")
        .groupBy("sensor_id", "_run")
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.count(F.lit(1)).alias("readings"),
            F.max("abs_dev").alias("max_abs_dev"),
        )
        .where(F.col("readings") >= min_len)
        .drop("_run")
    )


def gap_interpolation(
    readings: DataFrame, step_minutes: int = 5, max_gap_minutes: int = 30, chunk_minutes: int = 60
) -> DataFrame:
    """Each sensor on a UTC-aligned grid: bucket means where observed, linear fill of inner gaps
    no longer than ``max_gap_minutes``; no extrapolation."""
    observed = (
        readings.where(is_number("value"))
        .groupBy("sensor_id", bucket_start("time", step_minutes).alias("bucket"))
        .agg(F.avg("value").alias("value"))
        .withColumn("_chunk", time_chunk("bucket", chunk_minutes))
    )
    with_prev = previous_row(observed, ["sensor_id"], ["bucket"], "_chunk", ["bucket", "value"])
    step = F.expr(f"INTERVAL {step_minutes} MINUTES")
    span = minutes_between("bucket", "prev.bucket")
    fillable = with_prev.where(
        F.col("prev").isNotNull() & (span > step_minutes) & (span <= max_gap_minutes)
    )
    filled = fillable.select(
        "sensor_id",
        F.explode(F.sequence(F.col("prev.bucket") + step, F.col("bucket") - step, step)).alias("at"),
        F.col("prev.bucket").alias("b0"),
        F.col("prev.value").alias("v0"),
        F.col("bucket").alias("b1"),
        F.col("value").alias("v1"),
    ).select(
        "sensor_id",
        F.col("at").alias("bucket"),
        (F.col("v0") + (F.col("v1") - F.col("v0")) * minutes_between("at", "b0") / minutes_between("b1", "b0")).alias(
            "value"
        ),
        F.lit(True).alias("filled"),
    )
    return observed.select("sensor_id", "bucket", "value", F.lit(False).alias("filled")).unionByName(filled)


def reading_feature_pivot(readings: DataFrame, specs: DataFrame, minutes: int = 15) -> DataFrame:
    """Per station and 15-minute bucket, the mean of each spec type as its own column.

    The pivot values are the spec types, listed explicitly so Spark needs no
    extra pass to discover them.
    """
    types = sorted(r[0] for r in specs.select("reading_type").distinct().limit(1001).collect())
    if len(types) > 1000:
        raise ValueError("reading_specs is not a small lookup table")
    numeric = readings.where(is_number("value")).withColumn("_ntype", normalized_type("reading_type"))
    numeric = numeric.where(F.col("_ntype").isin(types))
    wide = (
        numeric.groupBy(station_of("sensor_id").alias("station_id"), bucket_start("time", minutes).alias("bucket"))
        .pivot("_ntype", types)
        .agg(F.avg("value"))
    )
    ordered = [t for t in ("voltage", "current", "frequency", "power_factor", "temperature") if t in types]
    ordered += [t for t in types if t not in ordered]
    return wide.select("station_id", "bucket", *ordered)


def equipment_health(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Daily health index per station: 100 − 50·out-of-range share − 30·flagged share − 20·hot share.

    Out-of-range share is over matched readings with a value; flagged share over
    all rows; hot share over temperature readings with a value, hot meaning above
    base + tolerance / 2. An empty denominator gives a share of 0.
    """
    checked = range_flags(with_spec(readings, specs))
    matched = F.col("value").isNotNull() & F.col("_spec_type").isNotNull()
    temp = matched & (F.col("_ntype") == "temperature")
    agg = checked.groupBy(station_of("sensor_id").alias("station_id"), utc_day("time").alias("day")).agg(
        F.count_if(matched).alias("_m"),
        F.count_if(matched & F.col("out_of_range")).alias("_oor"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(flagged()).alias("_f"),
        F.count_if(temp).alias("_t"),
        F.count_if(temp & (F.col("value") > F.col("_hot"))).alias("_hot"),
    )

    def share(num: str, den: str):
        return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(0.0))

    return (
        agg.withColumn("oor_share", share("_oor", "_m"))
        .withColumn("flag_share", share("_f", "_n"))
        .withColumn("hot_share", share("_hot", "_t"))
        .withColumn(
            "health",
            F.lit(100.0) - 50 * F.col("oor_share") - 30 * F.col("flag_share") - 20 * F.col("hot_share"),
        )
        .select("station_id", "day", "oor_share", "flag_share", "hot_share", "health")
    )


def validated_readings(readings: DataFrame, specs: DataFrame, conform_ok) -> DataFrame:
    """Conforming, unflagged, in-range readings, one per (sensor_id, time): lowest value wins,
    then lowest flag with NULL first. ``conform_ok`` is the constraint predicate column."""
    checked = range_flags(with_spec(readings.where(conform_ok), specs))
    keep = checked.where(
        (F.col("quality_flag").isNull() | (F.col("quality_flag") <= 0)) & (F.col("out_of_range") == F.lit(False))
    )
    best = F.min(F.struct("value", "quality_flag", "location", "unit", "_ntype")).alias("w")
    return keep.groupBy("sensor_id", "time").agg(best).select(
        "time",
        "sensor_id",
        F.col("w.location").alias("location"),
        F.col("w._ntype").alias("reading_type"),
        F.col("w.value").alias("value"),
        F.col("w.unit").alias("unit"),
        F.col("w.quality_flag").alias("quality_flag"),
    )


def latest_per_key(df: DataFrame, key: str, n: int, as_of: datetime | None = None, time_col: str = "time") -> DataFrame:
    """The newest ``n`` rows per ``key`` (at or before ``as_of`` when given), numbered 1 = newest.

    Ties on time go to the greater value, then the greater flag (NULL lowest). Filtering
    directly on ``row_number`` lets Spark plan a per-partition group limit before the
    shuffle, so each key ships at most ``n`` rows per task whatever its size.
    """
    if as_of is not None:
        df = df.where(F.col(time_col) <= F.lit(as_of).cast(TimestampType()))
    order = [F.col(time_col).desc(), F.col("value").desc_nulls_last(), F.col("quality_flag").desc_nulls_last()]
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)
