"""Forecast jobs: seasonal demand and price forecasts, and the rolling-origin demand backtest."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.models import forecast as fc
from gridflux.models import release
from gridflux.session import materialize, run_dir, use_utc
from gridflux.sources import store
from gridflux.sources.tables import scan_table

UTC = timezone.utc
ORIGIN = datetime(2024, 1, 22, tzinfo=UTC)
RELEASE_ORIGIN = datetime(2024, 1, 29, tzinfo=UTC)
BACKTEST_ORIGINS = [datetime(2024, 1, 15, tzinfo=UTC) + timedelta(days=i) for i in range(14)]


def seasonal_demand_forecast(spark: SparkSession, root: str, origin: datetime = ORIGIN) -> DataFrame:
    """Per region and horizon, written as the demand forecast table and read back."""
    use_utc(spark)
    demand = scan_table(spark, root, "power_demand")
    out = fc.seasonal_forecast(spark, demand, "region", "demand_mw", origin).select(
        F.col("key").alias("region"), "horizon", "target_time", F.col("forecast").alias("forecast_mw")
    )
    path = run_dir(spark, "seasonal_demand_forecast") + "/demand_forecast"
    out.write.partitionBy("horizon").parquet(path)
    return store.read_written(spark, path, out.schema)


def price_forecast(spark: SparkSession, root: str, origin: datetime = ORIGIN) -> DataFrame:
    """Seasonal trend price forecast per node at four horizons."""
    use_utc(spark)
    prices = scan_table(spark, root, "market_prices")
    return fc.seasonal_forecast(spark, prices, "node", "price_per_mwh", origin).select(
        F.col("key").alias("node"), "horizon", "target_time", F.col("forecast").alias("forecast_price")
    )


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Rolling-origin backtest of the seasonal demand forecast over 14 daily origins."""
    use_utc(spark)
    demand = scan_table(spark, root, "power_demand")
    return fc.backtest(spark, demand, "region", "demand_mw", BACKTEST_ORIGINS).select(
        F.col("key").alias("region"), "horizon", "n", "mae", "mape"
    )


def demand_forecast_release(spark: SparkSession, root: str) -> DataFrame:
    """The demand forecast of the method that was most accurate per region and horizon, with its past error.

    Written with the run: the errors of every method, and the released forecasts."""
    use_utc(spark)
    demand = scan_table(spark, root, "power_demand")
    said = materialize(release.all_forecasts(spark, demand, "region", "demand_mw", [*BACKTEST_ORIGINS, RELEASE_ORIGIN]))
    past, now = said.where(F.col("origin") != F.lit(RELEASE_ORIGIN)), said.where(F.col("origin") == F.lit(RELEASE_ORIGIN))
    base = run_dir(spark, "demand_forecast_release")
    errors = release.method_errors(past)
    errors.write.parquet(base + "/method_errors")
    out = release.released(now, store.read_written(spark, base + "/method_errors", errors.schema)).select(
        F.col("key").alias("region"), "horizon", "method", "n", "mae", "target_time", F.col("forecast").alias("forecast_mw")
    )
    out.write.parquet(base + "/released")
    return store.read_written(spark, base + "/released", out.schema)


_X = "(epoch_us({t}) - epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00'))::DOUBLE / 3600000000"
_HORIZONS = ("(VALUES ('15m', INTERVAL 15 minute), ('1h', INTERVAL 1 hour), ('24h', INTERVAL 24 hour), "
             "('7d', INTERVAL 7 day)) h(horizon, d)")


def _seasonal_sql(table: str, key: str, value: str, origins: str) -> str:
    """Forecast rows (key, origin, horizon, target_time, forecast) for every origin in ``origins``."""
    return f"""
WITH o AS (SELECT * FROM {origins}),
t AS (SELECT {key} AS key, o.origin, {value} AS y, {_X.format(t='time')} AS x, dayofweek(time) AS dow, hour(time) AS hod
      FROM {table}, o WHERE {value} IS NOT NULL AND time < o.origin),
l AS (SELECT key, origin, regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM t GROUP BY 1, 2 HAVING min(x) < max(x)),
s AS (SELECT t.key, t.origin, dow, hod, avg(y - (a + b * x)) AS season FROM t JOIN l USING (key, origin) GROUP BY 1, 2, 3, 4),
f AS (SELECT l.key, l.origin, h.horizon, l.origin + h.d AS target_time, a, b FROM l, {_HORIZONS})
SELECT f.key, f.origin, f.horizon, f.target_time,
       a + b * {_X.format(t='f.target_time')} + coalesce(s.season, 0) AS forecast
FROM f LEFT JOIN s ON s.key = f.key AND s.origin = f.origin
  AND s.dow = dayofweek(f.target_time) AND s.hod = hour(f.target_time)"""


_ONE_ORIGIN = "(SELECT TIMESTAMPTZ '2024-01-22 00:00:00+00' AS origin)"

SEASONAL_DEMAND_FORECAST_SQL = f"""
SELECT key AS region, horizon, target_time, forecast AS forecast_mw FROM ({_seasonal_sql('power_demand', 'region', 'demand_mw', _ONE_ORIGIN)})
"""

PRICE_FORECAST_SQL = f"""
SELECT key AS node, horizon, target_time, forecast AS forecast_price FROM ({_seasonal_sql('market_prices', 'node', 'price_per_mwh', _ONE_ORIGIN)})
"""

_BACKTEST_ORIGINS = ("(SELECT unnest(generate_series(TIMESTAMPTZ '2024-01-15 00:00:00+00', "
                     "TIMESTAMPTZ '2024-01-28 00:00:00+00', INTERVAL 1 day)) AS origin)")

FORECAST_BACKTEST_SQL = f"""
WITH p AS ({_seasonal_sql('power_demand', 'region', 'demand_mw', _BACKTEST_ORIGINS)}),
a AS (SELECT region AS key, time AS target_time, avg(demand_mw) AS actual FROM power_demand
      WHERE demand_mw IS NOT NULL GROUP BY 1, 2),
e AS (SELECT p.key, p.horizon, abs(p.forecast - a.actual) AS err, a.actual FROM p JOIN a USING (key, target_time))
SELECT key AS region, horizon, count(*)::BIGINT AS n, avg(err) AS mae,
       100 * avg(CASE WHEN actual <> 0 THEN err / abs(actual) END) AS mape
FROM e GROUP BY 1, 2
"""

_KNOWN_DEMAND = "(SELECT * FROM power_demand WHERE demand_mw IS NOT NULL AND NOT isnan(demand_mw))"
_RELEASE_ORIGINS = _BACKTEST_ORIGINS.replace("2024-01-28", "2024-01-29")

DEMAND_FORECAST_RELEASE_SQL = f"""
WITH a AS (SELECT region AS key, time, avg(demand_mw) AS actual FROM {_KNOWN_DEMAND} GROUP BY 1, 2),
t AS (SELECT key, origin, horizon, origin + d AS target_time, CASE horizon WHEN '7d' THEN 14 ELSE 7 END AS back
      FROM (SELECT DISTINCT key FROM a), {_RELEASE_ORIGINS}, {_HORIZONS}),
p AS ({_seasonal_sql(_KNOWN_DEMAND, 'region', 'demand_mw', _RELEASE_ORIGINS)}),
m AS (SELECT t.*, p.forecast AS seasonal, w.actual AS last_week, a.actual,
             (SELECT arg_max(l.actual, l.time) FROM a l WHERE l.key = t.key AND l.time < t.origin) AS latest
      FROM t LEFT JOIN p USING (key, origin, horizon, target_time)
      LEFT JOIN a w ON w.key = t.key AND w.time = t.target_time - back * INTERVAL 1 day
      LEFT JOIN a ON a.key = t.key AND a.time = t.target_time),
long AS (UNPIVOT (SELECT key, origin, horizon, target_time, actual, seasonal, last_week, latest FROM m)
         ON seasonal, last_week, latest INTO NAME method VALUE forecast),
e AS (SELECT key, horizon, method, count(*) AS n, avg(abs(forecast - actual)) AS mae FROM long
      JOIN m USING (key, origin, horizon, actual)
      WHERE origin < TIMESTAMPTZ '2024-01-29 00:00:00+00' AND seasonal + last_week + latest + actual IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT *, row_number() OVER (PARTITION BY key, horizon ORDER BY mae, method) AS place FROM e)
SELECT b.key AS region, b.horizon, b.method, b.n::BIGINT AS n, b.mae, t.target_time, long.forecast AS forecast_mw
FROM b JOIN t ON t.key = b.key AND t.horizon = b.horizon AND t.origin = TIMESTAMPTZ '2024-01-29 00:00:00+00'
LEFT JOIN long ON long.key = b.key AND long.horizon = b.horizon AND long.origin = t.origin AND long.method = b.method
WHERE place = 1
"""
