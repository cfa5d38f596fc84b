import pytest
from compare import assert_same

from gridflux.plans import reports


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_daily_report_agrees_with_sql(spark, sf0001, odd, part):
    root = odd if part == "odd" else sf0001
    report = reports.grid_daily_report(spark, root)
    assert report.count() == 28
    assert_same(report, reports.GRID_DAILY_REPORT_SQL, root, rel=1e-7)
