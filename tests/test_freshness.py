"""Tests for consumer outages and outlet freshness against hand-computed values."""

from datetime import date, datetime

import pytest

from presslake.monitoring.freshness import consumer_outages, outlet_freshness
from presslake.schemas import BRONZE, GOLD
from tests.support import article, make_bronze_row, make_df, collect_sorted_rows


def test_only_gaps_over_one_hour_are_outages(spark):
    first_load = datetime(2025, 3, 8, 22)
    an_hour_later = datetime(2025, 3, 8, 23)
    resumed_at = datetime(2025, 3, 10, 5, 0, 10)
    catch_up_loads = [
        resumed_at,
        resumed_at,
        resumed_at.replace(second=50),
        resumed_at.replace(minute=2),
    ]
    rows = [
        make_bronze_row(load_timestamp=ts)
        for ts in (first_load, an_hour_later, *catch_up_loads)
    ]
    assert collect_sorted_rows(consumer_outages(make_df(spark, rows, BRONZE))) == [
        (an_hour_later, resumed_at, 3)
    ]


def test_daily_outlet_is_flagged_stale_sooner_than_infrequent_outlet(spark):
    days_by_source = {
        "daily": range(1, 12),
        "rare": [1, 11, 11],
        "new": [21],
        None: [2],
    }
    rows = [
        article(source=source, processing_date=date(2025, 3, day))
        for source, active_days in days_by_source.items()
        for day in active_days
    ]
    freshness = outlet_freshness(make_df(spark, rows, GOLD)).drop(
        "first_run", "last_run"
    )
    assert collect_sorted_rows(freshness) == [
        ("daily", 11, 10, pytest.approx(0.5**10), True),
        ("new", 1, 0, 1.0, False),
        ("rare", 2, 10, 0.5, False),
    ]
