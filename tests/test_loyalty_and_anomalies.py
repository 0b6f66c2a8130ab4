import datetime as dt
import os

import numpy as np
import pytest
from storelens.plans import sales_anomalies


def test_anomalies_match_medians_of_the_rows_before(spark):
    rng = np.random.default_rng(5)
    sales = np.round(rng.normal(100, 5, 60), 2)
    sales[[20, 45]] = 400.0, 1.0
    days = [dt.date(2024, 1, 1) + dt.timedelta(2 * i) for i in range(60)]
    flat = [(d, "flat", "Beauty", 5.0 if i < 50 else 900.0) for i, d in enumerate(days)]
    rows = spark.createDataFrame([(d, "s", "Beauty", float(v)) for d, v in zip(days, sales)] + flat, "date date, store_id string, category string, total_sales double")
    want = {}
    for i in range(7, 60):
        before = sales[max(0, i - 28):i]
        middle = np.median(before)
        score = 0.6745 * (sales[i] - middle) / np.median(np.abs(before - middle))
        if abs(score) > 3.5:
            want[days[i]] = pytest.approx(score)
    got = sales_anomalies.find_anomalies(rows).collect()
    assert {r.date: r.score for r in got} == want and {r.store_id for r in got} == {"s"}
    assert {r.kind for r in got if r.date == days[45]} == {"low"} and days[20] in want


def test_each_median_is_computed_once_per_row(spark):
    rows = spark.createDataFrame([], "date date, store_id string, category string, total_sales double")
    plan = sales_anomalies.find_anomalies(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array(") + plan.count("array_sort(") == 2


def purchases(spark, rows, path):
    """Made-up purchases (customer, days before the last day, amount), written as a table."""
    end = dt.datetime(2024, 12, 31, 12)
    data = [(i, c, end - dt.timedelta(days=age), amount) for i, (c, age, amount) in enumerate(rows)]
    spark.createDataFrame(data, "purchase_id long, customer_id long, purchased_at timestamp_ntz, amount double").write.parquet(f"{path}/customer_purchases.parquet")
    return str(path)
