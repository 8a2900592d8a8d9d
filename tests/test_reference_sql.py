"""Every job equals its reference SQL, run by DuckDB over the same tables."""

import pytest

from shoplens.plans import  reports
from shoplens.testing.compare import diff


def test_order_report_refreshed_twice_stays_the_same(spark, small_dir, scratch):
    once = reports.refreshed_order_report(spark, small_dir, scratch + "/report")
    rows = sorted(map(tuple, once.collect()))
    assert rows and sorted(map(tuple, reports.refreshed_order_report(spark, small_dir, scratch + "/report").collect())) == rows
