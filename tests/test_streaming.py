"""Streams and merges against the same results stated in SQL, and reruns that change nothing."""

import os

from pyspark.sql import functions as F

from storelens.plans import corrections
from tests.sqlcheck import assert_same


def test_corrections_merge_matches_sql_and_is_idempotent(spark, data_root):
    base = os.path.join(data_root, "odd")
    first = corrections.upsert_sales_corrections(spark, base)
    assert_same(first, corrections.UPSERT_SALES_CORRECTIONS_SQL, base)
    target = corrections.work_path(spark, "sales_corrections", base) + "/table"
    landing = spark.read.parquet(os.path.join(base, "store_sales.parquet"))
    corrections.merge_landing_batch(spark, target, landing.where(F.month("loaded_at") == 3))
    assert_same(spark.read.parquet(target).select(*corrections.COLUMNS), corrections.UPSERT_SALES_CORRECTIONS_SQL,
                base)
