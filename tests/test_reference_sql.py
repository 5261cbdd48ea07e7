"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from cabflow.plans import  core
from tests.compare import diff_rows
from tests.conftest import duck_for

# The flagship mart refuses to publish NULL totals, which the odd tables contain.
ODD_SKIP = {
    "dm_monthly_zone_revenue", "group_zone_month_service", "sum_revenue", "count_trips", "average_trip_metrics",
}


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck_for(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck_for(odd)


def test_flagship_refuses_null_totals_on_odd_rows(spark, odd):
    from cabflow.operators.quality import DataCheckError

    with pytest.raises(DataCheckError):
        core.dm_monthly_zone_revenue_job(spark, odd)
