"""Reports read from stored tables equal those derived from the raw ones, and read only their dates' partitions."""

from __future__ import annotations

import re

import pytest

from compare import spark_rows
from storepulse.plans import reports, sales
from storepulse.sources import read_table

REPORTS = {
    "dau_total": {},
    "dau_hourly": {},
    "order_amount_total": {},
    "order_amount_hourly": {},
    "hourly_map": {"metric": "order_amount"},
    "realtime_hour": {"metric": "order_amount"},
    "hourly_zero_fill": {"metric": "order_amount"},
    "realtime_total": {},
}
SEARCHES = ("sale_search", "sale_page", "sale_age_share", "sale_gender_share", "sale_search_page")


@pytest.fixture(scope="module")
def store(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store"))
    reports.load_store(spark, read_table(spark, small_dir, "startup_log"), read_table(spark, small_dir, "order_changes"), folder)
    sales.store_sales(spark, small_dir, folder)
    return folder


def partition_filters(df) -> list[str]:
    """The partition filters of each file scan in a plan."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    return re.findall(r"PartitionFilters: \[(.*?)\], PushedFilters", plan)


@pytest.mark.parametrize("name", REPORTS)
def test_stored_reports_equal_derived_ones(spark, small_dir, store, name):
    report = getattr(reports, name)
    stored = report(spark, small_dir, store=store, **REPORTS[name])
    assert spark_rows(stored) == spark_rows(report(spark, small_dir, **REPORTS[name]))
    whole = [f for f in partition_filters(stored) if not re.search(r"(log_date|create_date)#\d+ (=|IN) ", f)]
    assert not whole or name == "realtime_total" and set(whole) == {""}  # devices' first dates are not kept by date


@pytest.mark.parametrize("name", SEARCHES)
def test_stored_searches_equal_derived_ones(spark, small_dir, store, name):
    search = getattr(sales, name)
    stored = search(spark, small_dir, keyword="a", store=store)
    assert spark_rows(stored) == spark_rows(search(spark, small_dir, keyword="a"))
    assert all(re.search(r"dt#\d+ = ", f) for f in partition_filters(stored))


def test_province_sales_read_no_buyers_or_items(spark, small_dir):
    result = sales.province_sales(spark, small_dir)
    files = {f.rsplit("/", 1)[-1] for f in result.inputFiles()}
    assert files == {"order_changes.parquet", "order_lines.parquet", "provinces.parquet"}
