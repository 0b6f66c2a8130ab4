"""Exact round trips and partition-count independence."""

import json
import os

from pyspark.sql import functions as F

from storelens.plans import review_reports, sales_features, sales_reports
from storelens.plans.inputs import sales_input
from storelens.session import work_path


def test_json_export_round_trips(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    out = sales_features.export_sales_json(spark, base).collect()
    rows = {(r["date"], r["category"]): r for r in
            sales_input(spark, base).where(F.col("store_id") == "store_1").drop("loaded_at").collect()}
    assert len(out) == len(rows)
    for r in out:
        rec = json.loads(r["record"])
        src = rows[(r["date"], r["category"])].asDict()
        assert list(rec) == [k for k, v in src.items() if v is not None]
        for k, v in rec.items():
            want = src[k].isoformat() if hasattr(src[k], "isoformat") else src[k]
            assert v == want
    written = spark.read.json(work_path(spark, "sales_json", base) + "/store_1")
    assert written.count() == len(rows)


def test_results_do_not_depend_on_partition_count(spark, data_root):
    """Same rows with 3 and 17 shuffle partitions (floating sums compared to 6 places)."""
    base = os.path.join(data_root, "sf0.001")
    jobs = [sales_reports.sales_analysis_requests, review_reports.product_insights, sales_features.split_by_position]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([sorted(str(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
                                   for r in job(spark, base).collect()) for job in jobs])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
