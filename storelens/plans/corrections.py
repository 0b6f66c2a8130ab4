"""Merging landed sales corrections into the processed sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.cleaning import SALES_CATEGORIES, canonical
from storelens.plans.inputs import table
from storelens.session import work_path
from storelens.sources.tables import path_exists
from storelens.streaming.sinks import merge_partitions

KEYS = ["date", "store_id", "category"]
COLUMNS = KEYS + ["total_sales", "online_sales", "in_store_sales", "num_customers", "loaded_at"]


def winner_order() -> list:
    """Newest load first; rows loaded at the same moment are ordered by their values, nulls last."""
    return [F.col("loaded_at").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in COLUMNS[3:-1]]


def merge_landing_batch(spark: SparkSession, target: str, batch: DataFrame) -> None:
    """Merge one landing batch into the target table; the latest load wins per key."""
    rows = (batch.withColumn("category", canonical("category", SALES_CATEGORIES))
            .where(F.col("category").isNotNull()).select(*COLUMNS)
            .withColumn("month", F.trunc("date", "month")))
    merge_partitions(spark, target, rows, KEYS, winner_order(), "month")


def upsert_sales_corrections(spark: SparkSession, base: str, batch_unit: str = "quarter") -> DataFrame:
    """Reads landing sales in batches by load period (quarter by default) and merges each into the keyed table.

    A marker names each merged batch and its number of rows, so a restart skips finished
    batches, and a batch that has gained rows since is merged again. That is harmless:
    the latest load per key always wins.
    """
    landing = table(spark, base, "store_sales")
    path = work_path(spark, "sales_corrections", base)
    target, markers = path + "/table", path + "/_merged"
    period = F.date_format(F.trunc("loaded_at", batch_unit), "yyyyMMdd").alias("period")
    batches = landing.groupBy(period).agg(F.count("*").alias("rows"), F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
    for b in batches.where("period is not null").orderBy("period").collect():
        marker = f"{markers}/{b.period}-{b.rows}"
        if path_exists(spark, marker):
            continue
        merge_landing_batch(spark, target, landing.where(F.col("loaded_at").between(F.lit(b.first), F.lit(b.last))))
        spark.createDataFrame([(b.period,)], "batch string").write.mode("overwrite").json(marker)
    return spark.read.parquet(target).select(*COLUMNS)


UPSERT_SALES_CORRECTIONS_SQL = """
WITH c AS (SELECT date, store_id,
    CASE lower(trim(category)) WHEN 'electronics' THEN 'Electronics' WHEN 'clothing' THEN 'Clothing'
      WHEN 'groceries' THEN 'Groceries' WHEN 'home goods' THEN 'Home Goods' WHEN 'beauty' THEN 'Beauty' END AS category,
    total_sales, online_sales, in_store_sales, num_customers, loaded_at FROM store_sales)
SELECT date, store_id, category, total_sales, online_sales, in_store_sales, num_customers, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY date, store_id, category ORDER BY loaded_at DESC,
    total_sales NULLS LAST, online_sales NULLS LAST, in_store_sales NULLS LAST, num_customers NULLS LAST) AS rn
  FROM c WHERE category IS NOT NULL) WHERE rn = 1
"""
