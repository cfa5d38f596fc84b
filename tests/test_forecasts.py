import pytest
from compare import assert_same

from gridflux.plans import forecasts

CASES = [
    (forecasts.seasonal_demand_forecast, forecasts.SEASONAL_DEMAND_FORECAST_SQL),
    (forecasts.price_forecast, forecasts.PRICE_FORECAST_SQL),
    (forecasts.forecast_backtest, forecasts.FORECAST_BACKTEST_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001, rel=1e-6)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd, rel=1e-6)
