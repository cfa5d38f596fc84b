"""Model jobs: boosted demand forecast, outage probability and isolation-forest scores."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from gridflux.models import isolation, learned
from gridflux.operators import sensors
from gridflux.plans.grid import weather_observations
from gridflux.plans.sensors import equipment_health_table
from gridflux.session import run_dir, use_utc
from gridflux.sources.tables import scan_table

UTC = timezone.utc
ORIGIN = datetime(2024, 1, 22, tzinfo=UTC)
BOOSTED_HORIZONS = {"1h": timedelta(hours=1), "24h": timedelta(hours=24)}
OUTAGE_TRAIN_END = datetime(2024, 1, 15, tzinfo=UTC)
OUTAGE_SCORE_END = datetime(2024, 1, 28, tzinfo=UTC)
FEATURE_TYPES = ["voltage", "current", "frequency", "power_factor", "temperature"]


def boosted_demand_forecast(spark: SparkSession, root: str, origin: datetime = ORIGIN) -> DataFrame:
    """One boosted-tree model per horizon trained before ``origin``; models are saved with the run."""
    use_utc(spark)
    demand = scan_table(spark, root, "power_demand")
    models = run_dir(spark, "boosted_demand_forecast") + "/models"
    return learned.boosted_demand_forecast(demand, weather_observations(spark, root), origin, BOOSTED_HORIZONS, models)


def outage_probability(spark: SparkSession, root: str) -> DataFrame:
    """Probability of an outage within 7 days per station-day, from daily health history."""
    use_utc(spark)
    health = equipment_health_table(spark, root)
    outages = scan_table(spark, root, "outage_records")
    model = run_dir(spark, "outage_probability") + "/model"
    return learned.outage_probability(health, outages, OUTAGE_TRAIN_END, OUTAGE_TRAIN_END, OUTAGE_SCORE_END, model)


def isolation_anomaly_scores(spark: SparkSession, root: str, trees: int = 100, sample: int = 256, seed: int = 42) -> DataFrame:
    """Isolation-forest score per station and 15-minute interval of the five rated sensor means."""
    use_utc(spark)
    readings = scan_table(spark, root, "sensor_readings")
    specs = scan_table(spark, root, "reading_specs")
    features = sensors.reading_feature_pivot(readings, specs)
    cols = [c for c in FEATURE_TYPES if c in features.columns]
    scored, _ = isolation.isolation_scores(features, ["station_id", "bucket"], cols, trees, sample, seed)
    return scored
