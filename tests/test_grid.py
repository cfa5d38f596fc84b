import pytest
from compare import assert_same

from gridflux.plans import grid

CASES = [
    (grid.station_registry_upsert, grid.STATION_REGISTRY_UPSERT_SQL),
    (grid.station_history_versions, grid.STATION_HISTORY_VERSIONS_SQL),
    (grid.station_availability, grid.STATION_AVAILABILITY_SQL),
    (grid.reserve_margin, grid.RESERVE_MARGIN_SQL),
    (grid.remaining_useful_life, grid.REMAINING_USEFUL_LIFE_SQL),
    (grid.health_before_outage, grid.HEALTH_BEFORE_OUTAGE_SQL),
    (grid.station_health_watchlist, grid.STATION_HEALTH_WATCHLIST_SQL),
    (grid.current_prices, grid.CURRENT_PRICES_SQL),
    (grid.price_daily_stats, grid.PRICE_DAILY_STATS_SQL),
    (grid.price_spike_events, grid.PRICE_SPIKE_EVENTS_SQL),
    (grid.merit_order_marginal_cost, grid.MERIT_ORDER_MARGINAL_COST_SQL),
    (grid.trade_signals, grid.TRADE_SIGNALS_SQL),
    (grid.weather_payload_load, grid.WEATHER_PAYLOAD_LOAD_SQL),
    (grid.latest_regional_weather, grid.LATEST_REGIONAL_WEATHER_SQL),
    (grid.weather_asof_demand, grid.WEATHER_ASOF_DEMAND_SQL),
    (grid.readings_reject_report, grid.READINGS_REJECT_REPORT_SQL),
    (grid.readings_conform_load, grid.READINGS_CONFORM_LOAD_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001, rel=1e-7)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd, rel=1e-7)


def test_reject_report_and_load_partition_the_input(spark, odd):
    from gridflux.sources.tables import scan_table

    total = scan_table(spark, odd, "sensor_readings").count()
    assert grid.readings_reject_report(spark, odd).count() + grid.readings_conform_load(spark, odd).count() == total
