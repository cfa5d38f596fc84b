"""Learned models on MLlib: boosted-tree demand forecasts and outage probability.

Leakage rules are built into the features. For a forecast of time ``t`` at
horizon ``h``, every lagged input comes from rows timed at or before ``t − h``
and the model for ``h`` is trained only on targets at or before ``origin − h``
(so for any ``t ≥ origin`` the whole model depends on data up to ``t − h``).
Outage features use only health rows up to the day being scored.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflux.operators.joins import bounded_broadcast
from gridflux.operators.sequence import asof_join
from gridflux.session import materialize

DEMAND_FEATURES = ["lag_h", "lag_day", "lag_week", "temp_h", "hour", "dow", "region_level"]


def demand_targets(demand: DataFrame) -> DataFrame:
    """Distinct (region, time) with non-NULL demand; the actual is their mean demand."""
    return demand.where(F.col("demand_mw").isNotNull()).groupBy("region", "time").agg(F.avg("demand_mw").alias("actual"))


def demand_features(targets: DataFrame, observations: DataFrame, horizon: timedelta) -> DataFrame:
    """Features of each target (region, time) usable at horizon ``h``: the latest demand at or
    before ``t − h``, the demand at the same time of day ``⌈h / 1 day⌉`` days and one week
    back, the latest weather temperature at or before ``t − h``, and calendar fields of ``t``."""
    h_min = int(horizon.total_seconds() // 60)
    days_back = max(1, -(-h_min // (24 * 60)))
    probe = targets.withColumn("_cut", F.col("time") - F.make_dt_interval(mins=F.lit(h_min)))
    series = targets.select("region", F.col("time").alias("_lt"), F.col("actual").alias("lag_h"))
    with_lag = asof_join(probe, series, "region", "_cut", "_lt", ["lag_h"], 24 * 60)
    day = series.select("region", (F.col("_lt") + F.make_dt_interval(days=F.lit(days_back))).alias("time"), F.col("lag_h").alias("lag_day"))
    week = series.select("region", (F.col("_lt") + F.make_dt_interval(days=F.lit(7))).alias("time"), F.col("lag_h").alias("lag_week"))
    obs = observations.select("region", F.col("time").alias("_wt"), F.col("temp_c").alias("temp_h"), "payload_id")
    out = (
        with_lag.drop("matched_time")
        .join(day, ["region", "time"], "left")
        .join(week, ["region", "time"], "left")
    )
    out = asof_join(out, obs, "region", "_cut", "_wt", ["temp_h"], 6 * 60, tie="payload_id").drop("matched_time")
    return out.withColumn("hour", F.hour("time").cast("double")).withColumn("dow", F.dayofweek("time").cast("double"))


def fit_demand_model(train: DataFrame, max_iter: int = 20, max_depth: int = 5, step: float = 0.3, seed: int = 42) -> PipelineModel:
    assembler = VectorAssembler(inputCols=DEMAND_FEATURES, outputCol="features")
    gbt = GBTRegressor(
        featuresCol="features", labelCol="actual", maxIter=max_iter, maxDepth=max_depth, stepSize=step, seed=seed
    )
    return Pipeline(stages=[assembler, gbt]).fit(train)


def _fill_from_training(feats: DataFrame, levels: DataFrame) -> DataFrame:
    """Missing lags fall back to the region's training mean (a pre-origin statistic)."""
    f = feats.join(bounded_broadcast(levels), "region", "left")
    lvl = F.coalesce(F.col("region_level"), F.lit(0.0))
    return (
        f.withColumn("region_level", lvl)
        .withColumn("lag_h", F.coalesce("lag_h", lvl))
        .withColumn("lag_day", F.coalesce("lag_day", "lag_h"))
        .withColumn("lag_week", F.coalesce("lag_week", "lag_day"))
        .withColumn("temp_h", F.coalesce("temp_h", F.col("temp_mean"), F.lit(0.0)))
    )


def boosted_demand_forecast(
    demand: DataFrame, observations: DataFrame, origin: datetime, horizons: dict[str, timedelta], model_dir: str | None = None
) -> DataFrame:
    """One gradient-boosted model per horizon; forecasts for every target at or after ``origin``."""
    targets = demand_targets(demand)
    origin_lit = F.lit(origin).cast("timestamp")
    outputs = []
    for label, horizon in horizons.items():
        cutoff = F.lit(origin - horizon).cast("timestamp")
        feats = demand_features(targets, observations, horizon)
        history = targets.where(F.col("time") <= cutoff)
        levels = history.groupBy("region").agg(F.avg("actual").alias("region_level"))
        temp_mean = observations.where(F.col("time") <= cutoff).agg(F.avg("temp_c")).first()[0]  # one row
        feats = materialize(_fill_from_training(feats.withColumn("temp_mean", F.lit(temp_mean).cast("double")), levels))
        train = feats.where(F.col("time") <= cutoff)
        model = fit_demand_model(train)
        if model_dir:
            model.write().overwrite().save(f"{model_dir}/horizon={label}")
        scored = model.transform(feats.where(F.col("time") >= origin_lit))
        outputs.append(
            scored.select("region", F.lit(label).alias("horizon"), F.col("time").alias("target_time"), F.col("prediction").alias("forecast_mw"))
        )
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out


OUTAGE_FEATURES = [
    "health", "health_7d", "health_min_7d", "health_slope_7d",  # risk may not rise with better health
    "oor_share", "flag_share", "hot_share", "health_drop",  # risk may not fall as these grow
]
# Sign of each coefficient allowed by domain knowledge: -1 non-positive, +1 non-negative.
OUTAGE_SIGNS = [-1, -1, -1, -1, 1, 1, 1, 1]


def outage_labels(health: DataFrame, outages: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Label a station-day 1 when an outage of the station starts after the day ends and within
    ``horizon_days`` of that; reports repeated for the same start count once."""
    starts = outages.select("station_id", "started_at").distinct()
    probes = starts.select(
        "station_id", "started_at", F.explode(F.sequence(F.lit(0), F.lit(horizon_days + 1))).alias("_k")
    ).withColumn("day", F.date_sub(F.to_date("started_at"), F.col("_k")))
    day_end = F.to_timestamp(F.date_add("day", 1))
    hit = probes.where(
        (F.col("started_at") > day_end) & (F.col("started_at") <= day_end + F.make_dt_interval(days=F.lit(horizon_days)))
    ).select("station_id", "day").distinct().withColumn("label", F.lit(1.0))
    return health.join(hit, ["station_id", "day"], "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def outage_features(health: DataFrame) -> DataFrame:
    """Health history features of each station-day, from that day and the six before it only."""
    w = Window.partitionBy("station_id").orderBy(F.col("day").cast("timestamp").cast("long")).rangeBetween(-6 * 86400, 0)
    x = F.datediff("day", F.lit("2024-01-01")).cast("double")
    return (
        health.withColumn("_x", x)
        .withColumn("health_7d", F.avg("health").over(w))
        .withColumn("health_min_7d", F.min("health").over(w))
        .withColumn("health_drop", F.col("health_7d") - F.col("health"))
        .withColumn(
            "health_slope_7d",
            F.coalesce(
                (F.avg(F.col("_x") * F.col("health")).over(w) - F.avg("_x").over(w) * F.avg("health").over(w))
                / F.when(F.var_pop("_x").over(w) > 0, F.var_pop("_x").over(w)),
                F.lit(0.0),
            ),
        )
        .drop("_x")
    )


def outage_probability(
    health: DataFrame, outages: DataFrame, train_end: datetime, score_start: datetime, score_end: datetime,
    model_dir: str | None = None,
) -> DataFrame:
    """Logistic regression on health history; probability of an outage within 7 days per station-day."""
    from pyspark.ml.linalg import Matrices

    data = materialize(outage_labels(outage_features(health), outages))
    train = data.where(F.col("day") < F.lit(train_end.date()))
    assembler = VectorAssembler(inputCols=OUTAGE_FEATURES, outputCol="features", handleInvalid="keep")
    free = 1e9  # finite: an infinite bound times the zero spread of a constant feature is not a number
    lower = Matrices.dense(1, len(OUTAGE_SIGNS), [0.0 if s > 0 else -free for s in OUTAGE_SIGNS])
    upper = Matrices.dense(1, len(OUTAGE_SIGNS), [0.0 if s < 0 else free for s in OUTAGE_SIGNS])
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=200, regParam=0.0,
        lowerBoundsOnCoefficients=lower, upperBoundsOnCoefficients=upper,
    )
    model = Pipeline(stages=[assembler, lr]).fit(train)
    if model_dir:
        model.write().overwrite().save(model_dir)
    score = data.where((F.col("day") >= F.lit(score_start.date())) & (F.col("day") <= F.lit(score_end.date())))
    return model.transform(score).select("station_id", "day", vector_to_array("probability")[1].alias("probability"))
