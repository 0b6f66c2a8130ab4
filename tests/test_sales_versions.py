"""Versions of the sales table against the table rebuilt for each month, and publishing in several runs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storelens.operators.cleaning import SALES_KEYS, current_sales
from storelens.plans import sales_versions
from storelens.plans.inputs import table


def as_of(spark, base, month):
    """Every key with its other columns after the loads of ``month``."""
    until = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    rows = current_sales(table(spark, base, "store_sales").where(F.col("loaded_at") < F.lit(until).cast("timestamp_ntz"))).collect()
    return {tuple(r[k] for k in SALES_KEYS): tuple(r) for r in rows}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_versions_match_the_table_of_each_month(spark, data_root, name, monkeypatch, tmp_path):
    base = os.path.join(data_root, name)
    monkeypatch.setattr(sales_versions, "work_path", lambda spark, job, source: str(tmp_path / job))
    assert sales_versions.read_sales(spark, base).count() == table(spark, base, "store_sales").count()
    sales_versions.publish_new_versions(spark, base, until=dt.date(2023, 6, 1))
    first = sales_versions.read_sales(spark, base).count()
    report = {r.version: r for r in sales_versions.publish_sales_versions(spark, base).collect()}
    files = sorted(str(p) for p in tmp_path.rglob("*.parquet"))
    assert sorted(report) == sorted({r.version for r in sales_versions.publish_sales_versions(spark, base).collect()})
    assert files == sorted(str(p) for p in tmp_path.rglob("*.parquet"))  # a rerun publishes nothing twice
    for month in (min(report), dt.date(2023, 6, 1), dt.date(2024, 3, 1), max(report)):
        now, before = as_of(spark, base, month), as_of(spark, base, (month - dt.timedelta(days=1)).replace(day=1))
        got = sales_versions.read_sales(spark, base, month)
        assert {tuple(r[k] for k in SALES_KEYS): tuple(r) for r in got.collect()} == now
        row, at = report[month], got.columns.index("total_sales")
        assert row.rows == len(now) and row.total_sales == pytest.approx(sum(r[at] or 0 for r in now.values()))
        assert row.added == len(now.keys() - before.keys())
        assert row.corrected == sum(now[k][:-1] != before[k][:-1] for k in before)  # loaded_at is the last column
    assert first == report[dt.date(2023, 6, 1)].rows and sum(r.added for r in report.values()) == report[max(report)].rows
