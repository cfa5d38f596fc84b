"""Reports over the whole grid, put together from the hourly and daily jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.functions.grid import utc_day
from gridflux.plans import energy, grid, sensors
from gridflux.session import run_dir, use_utc
from gridflux.sources import store
from gridflux.sources.tables import read_tables

FIRST_DAY, LAST_DAY = date(2024, 1, 1), date(2024, 1, 28)


def grid_daily_report(spark: SparkSession, root: str, first: date = FIRST_DAY, last: date = LAST_DAY) -> DataFrame:
    """Demand, energy, emissions, reserve, prices, outages and anomalies of the grid, one row per day.

    Every part is one row per day before it is joined, so the report costs no more than its sources. Days
    without data are there too: counts are then 0 and measures NULL. Written with the run and read back."""
    use_utc(spark)
    prices, outages = read_tables(spark, root, "market_prices", "outage_records")
    by_hour = utc_day("hour").alias("day")
    greatest = F.max(F.struct("demand_mw", -F.unix_micros("hour")))  # the earlier hour wins a tie
    demand = energy.demand_vs_generation(spark, root).where("demand_mw is not null").groupBy(by_hour).agg(greatest.alias("peak"))
    parts = [
        demand.select("day", F.col("peak.demand_mw").alias("peak_demand_mw"), F.timestamp_micros(-F.col("peak.col2")).alias("peak_hour")),
        energy.renewable_share(spark, root).select("day", F.col("total_mwh").alias("generated_mwh"), F.col("share").alias("renewable_share")),
        energy.carbon_intensity(spark, root).groupBy(by_hour).agg(F.sum("tons").alias("emissions_tons")),
        grid.reserve_margin(spark, root).groupBy(by_hour).agg(F.min("margin_pct").alias("min_margin_pct")),
        prices.groupBy(utc_day("time").alias("day")).agg(F.avg("price_per_mwh").alias("mean_price")),
        outages.groupBy(utc_day("started_at").alias("day")).agg(F.count_distinct("station_id", "started_at").alias("outages_started")),
        sensors.anomaly_rate_daily(spark, root).groupBy("day").agg(F.sum("anomalous").alias("anomalous_readings")),
    ]
    report = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    for part in parts:
        report = report.join(part, "day", "left")
    report = report.fillna(0, ["outages_started", "anomalous_readings"])
    path = run_dir(spark, "grid_daily_report") + "/grid_daily_report"
    store.one_file(report).write.parquet(path)  # one row per day
    return store.read_written(spark, path, report.schema)


GRID_DAILY_REPORT_SQL = f"""
WITH t AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-01-28', INTERVAL 1 day)) AS DATE) AS day),
d AS (SELECT day, demand_mw, hour FROM (
        SELECT CAST(hour AS DATE) AS day, *, row_number() OVER (PARTITION BY CAST(hour AS DATE) ORDER BY demand_mw DESC, hour) AS place
        FROM ({energy.DEMAND_VS_GENERATION_SQL}) WHERE demand_mw IS NOT NULL) WHERE place = 1),
c AS (SELECT CAST(hour AS DATE) AS day, sum(tons) AS tons FROM ({energy.CARBON_INTENSITY_SQL}) GROUP BY 1),
m AS (SELECT CAST(hour AS DATE) AS day, min(margin_pct) AS pct FROM ({grid.RESERVE_MARGIN_SQL}) GROUP BY 1),
p AS (SELECT CAST(time AS DATE) AS day, avg(price_per_mwh) AS price FROM market_prices GROUP BY 1),
o AS (SELECT CAST(started_at AS DATE) AS day, count(DISTINCT (station_id, started_at)) AS n FROM outage_records GROUP BY 1),
a AS (SELECT day, sum(anomalous) AS n FROM ({sensors.ANOMALY_RATE_DAILY_SQL}) GROUP BY 1)
SELECT t.day, d.demand_mw AS peak_demand_mw, d.hour AS peak_hour, r.total_mwh AS generated_mwh, r.share AS renewable_share,
       c.tons AS emissions_tons, m.pct AS min_margin_pct, p.price AS mean_price, coalesce(o.n, 0)::BIGINT AS outages_started,
       coalesce(a.n, 0)::BIGINT AS anomalous_readings
FROM t LEFT JOIN d USING (day) LEFT JOIN ({energy.RENEWABLE_SHARE_SQL}) r USING (day) LEFT JOIN c USING (day)
LEFT JOIN m USING (day) LEFT JOIN p USING (day) LEFT JOIN o USING (day) LEFT JOIN a USING (day)
"""
