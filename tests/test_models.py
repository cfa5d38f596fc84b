"""Learned models: quality on held-out time, leakage laws, and the isolation forest's ranking."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gridflux.models import isolation, learned
from gridflux.plans import models
from gridflux.plans.grid import weather_observations
from gridflux.plans.sensors import equipment_health_table
from gridflux.sources.tables import scan_table

UTC = timezone.utc


def test_boosted_forecast_beats_the_mean_by_a_fifth(spark, sf001):
    out = models.boosted_demand_forecast(spark, sf001)
    targets = learned.demand_targets(scan_table(spark, sf001, "power_demand"))
    assert out.count() == targets.where(F.col("time") >= F.lit(models.ORIGIN)).count() * len(models.BOOSTED_HORIZONS)
    base = targets.where(F.col("time") < F.lit(models.ORIGIN)).groupBy("region").agg(F.avg("actual").alias("m"))
    scored = out.join(targets.withColumnRenamed("time", "target_time"), ["region", "target_time"]).join(base, "region")
    for r in scored.groupBy("horizon").agg(
        F.avg(F.abs(F.col("forecast_mw") - F.col("actual"))).alias("mae"), F.avg(F.abs(F.col("m") - F.col("actual"))).alias("base")
    ).collect():
        assert r["mae"] <= 0.8 * r["base"], r


def test_boosted_features_ignore_rows_after_the_cut(spark, sf001):
    demand = scan_table(spark, sf001, "power_demand")
    obs = weather_observations(spark, sf001)
    targets = learned.demand_targets(demand)
    t = datetime(2024, 1, 24, 12, tzinfo=UTC)
    h = timedelta(hours=24)
    changed = targets.withColumn("actual", F.when(F.col("time") > F.lit(t - h), F.col("actual") * 3).otherwise(F.col("actual")))
    cols = ["lag_h", "lag_day", "lag_week", "temp_h", "hour", "dow"]
    a = learned.demand_features(targets, obs, h).where(F.col("time") == F.lit(t)).select("region", *cols).collect()
    b = learned.demand_features(changed, obs, h).where(F.col("time") == F.lit(t)).select("region", *cols).collect()
    assert a and sorted(a) == sorted(b)


def _ranking(rows):
    """Area under the ROC curve of (probability, label) rows."""
    pos = [p for p, label in rows if label == 1]
    neg = [p for p, label in rows if label == 0]
    return sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))


def test_outage_probability_ranks_failing_station_days_first(spark):
    import random

    # Made-up history: 60 stations, each wearing down over the ten days before its outage.
    rnd = random.Random(3)
    first = datetime(2024, 1, 1, tzinfo=UTC)
    health, outages = [], []
    for station in range(60):
        fails = rnd.randrange(5, 28)
        outages.append((f"S{station}", first + timedelta(days=fails, hours=6)))
        for day in range(28):
            wear = max(0, 10 - (fails - day)) / 10 if day <= fails else 0
            share = max(0.0, 0.02 + 0.2 * wear + rnd.gauss(0, 0.03))
            health.append((f"S{station}", (first + timedelta(days=day)).date(), 100 - 100 * share, share, share / 2, 0.0))
    health = spark.createDataFrame(
        health, "station_id string, day date, health double, oor_share double, flag_share double, hot_share double"
    )
    outages = spark.createDataFrame(outages, "station_id string, started_at timestamp")
    start, end = datetime(2024, 1, 15, tzinfo=UTC), datetime(2024, 1, 21, tzinfo=UTC)
    scored = learned.outage_probability(health, outages, start, start, end)
    rows = scored.join(learned.outage_labels(health, outages), ["station_id", "day"]).select("probability", "label").collect()
    assert len(rows) == 60 * 7 and _ranking(rows) >= 0.7


def test_outage_probability_covers_every_station_day(spark, sf001):
    rows = models.outage_probability(spark, sf001).collect()
    days = equipment_health_table(spark, sf001).where("day between '2024-01-15' and '2024-01-28'")
    assert len(rows) == days.count() and all(0.0 <= r["probability"] <= 1.0 for r in rows)


def test_isolation_forest_ranks_planted_outliers_first_and_repeats(spark):
    import random

    rnd = random.Random(7)
    # Made-up feature rows: 2000 points around the origin and 5 planted far outliers.
    rows = [(f"s{i}", float(rnd.gauss(0, 1)), float(rnd.gauss(0, 1))) for i in range(2000)]
    rows += [(f"out{i}", 8.0 + i, -8.0 - i) for i in range(5)]
    df = spark.createDataFrame(rows, "id string, a double, b double")
    scored, _ = isolation.isolation_scores(df, ["id"], ["a", "b"], trees=50, sample=128, seed=3)
    top = [r["id"] for r in scored.orderBy(F.col("score").desc()).limit(5).collect()]
    assert sorted(top) == [f"out{i}" for i in range(5)]
    again, _ = isolation.isolation_scores(df, ["id"], ["a", "b"], trees=50, sample=128, seed=3)
    assert {r["id"]: r["score"] for r in scored.collect()} == {r["id"]: r["score"] for r in again.collect()}


def test_isolation_scores_cover_every_interval(spark, sf0001):
    out = models.isolation_anomaly_scores(spark, sf0001, trees=20, sample=64)
    n = out.count()
    assert n > 0 and out.where((F.col("score") <= 0) | (F.col("score") >= 1)).count() == 0
