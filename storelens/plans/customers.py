"""Customer segments from single purchases."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import segments as seg
from storelens.operators.cleaning import SALES_CATEGORIES, nan_to_null, standardize
from storelens.plans.inputs import table
from storelens.session import work_path

BASIC = ["spend", "mean_purchase", "purchases", "online_share", "returned_share"]
FEATURES = BASIC + [f"share_{c}" for c in SALES_CATEGORIES]


def customer_profiles(purchases: DataFrame) -> DataFrame:
    """Spend, mean purchase, number of purchases, and shares of online, returned and each category's purchases."""
    rows = purchases.where(F.col("customer_id").isNotNull()).distinct().select(
        "customer_id", nan_to_null("amount"), "returned", *[F.lower(F.trim(c)).alias(c) for c in ("channel", "category")])

    def share(condition):
        return F.coalesce(F.avg(condition.cast("double")), F.lit(0.0))

    return rows.groupBy("customer_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("spend"), F.coalesce(F.avg("amount"), F.lit(0.0)).alias("mean_purchase"),
        F.count(F.lit(1)).cast("double").alias("purchases"), share(F.col("channel") == "online").alias("online_share"),
        share(F.col("returned")).alias("returned_share"),
        *[share(F.col("category") == c.lower()).alias(f"share_{c}") for c in SALES_CATEGORIES])


def segment_customers(spark: SparkSession, base: str, k: int = 5, restarts: int = 10) -> DataFrame:
    """Clusters customers by k-means on standardized profiles; writes their segments, the centres and the scaling."""
    path = work_path(spark, "customer_segments", base)
    profiles = customer_profiles(table(spark, base, "customer_purchases")).persist()
    scaling = profiles.agg(*[F.avg(c).alias(f"mean_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"deviation_{c}") for c in FEATURES]).first()
    points = standardize(profiles, FEATURES).select(
        F.col("customer_id").cast("string").alias("id"), F.array(*FEATURES).alias("vec")).persist()
    if points.isEmpty():
        return spark.createDataFrame([], "customer_id long, segment int, distance double")
    centres, _ = seg.kmeans_sweep(points, [k], restarts=restarts)
    model = {"features": FEATURES, "centres": centres[k].tolist(), "scaling": scaling.asDict()}
    spark.createDataFrame([(json.dumps(model),)], "model string").coalesce(1).write.mode("overwrite").json(path + "/model")
    seg.assign(points, centres[k]).select(F.col("id").cast("long").alias("customer_id"), F.col("label").cast("int").alias("segment"),
                                          "distance").write.mode("overwrite").parquet(path + "/segments")
    points.unpersist()
    profiles.unpersist()
    return spark.read.parquet(path + "/segments")
