"""Monthly versions of the sales table that all stay readable.

A version holds what the table was after one calendar month's loads. Only rows that a month
brought or corrected are stored, so a new version costs what changed. Each run writes one
batch of months in a single step: Spark's success marker, written last, publishes it. Readers
take published batches alone and fix their version first, so they never see a mix.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators.cleaning import SALES_KEYS, current_sales
from storelens.plans.inputs import table
from storelens.session import work_path
from storelens.sources.tables import path_exists


def _batches(spark: SparkSession, base: str) -> tuple[list[str], dt.date | None]:
    """The published batches in order, and the newest version with changes. Each batch is named for the version before it."""
    folder, found, newest = work_path(spark, "sales_versions", base), [], None
    while path_exists(spark, f"{folder}/after-{newest or 'nothing'}/_SUCCESS"):
        found.append(f"{folder}/after-{newest or 'nothing'}")
        newest = spark.read.parquet(found[-1]).agg(F.max("version")).first()[0]
    return found, newest


def publish_new_versions(spark: SparkSession, base: str, until: dt.date | None = None) -> None:
    """Publish the months loaded since the newest version, up to that of ``until``; without any, nothing is written.

    A run that broke off left no success marker, so the next one writes its batch again.
    """
    _, newest = _batches(spark, base)
    raw = table(spark, base, "store_sales").withColumn("version", F.trunc("loaded_at", "month"))
    new = raw.where((F.col("version") > F.lit(newest)) if newest else F.lit(True)).where((F.col("version") <= F.lit(until)) if until else F.lit(True))
    changes = current_sales(new, per=("version",))
    if not changes.isEmpty():
        path = f"{work_path(spark, 'sales_versions', base)}/after-{newest or 'nothing'}"
        changes.repartition("version").write.mode("overwrite").partitionBy("version").parquet(path)


def sales_changes(spark: SparkSession, base: str) -> DataFrame | None:
    """Every row that some version brought or corrected, or None before the first version."""
    batches, _ = _batches(spark, base)
    return reduce(DataFrame.unionByName, map(spark.read.parquet, batches)) if batches else None


def read_sales(spark: SparkSession, base: str, version: dt.date | None = None) -> DataFrame:
    """The sales table as of ``version`` (a first day of a month), by default the newest; the raw table if there is none."""
    changes = sales_changes(spark, base)
    if changes is None:
        return table(spark, base, "store_sales")
    known = changes.where(F.col("version") <= F.lit(version)) if version else changes
    values = [c for c in changes.columns if c not in (*SALES_KEYS, "version")]
    latest = known.groupBy(*SALES_KEYS).agg(F.max_by(F.struct(*values), "version").alias("row")).select(*SALES_KEYS, "row.*")
    return latest.select(*[c for c in changes.columns if c != "version"])


def publish_sales_versions(spark: SparkSession, base: str) -> DataFrame:
    """Publish all months that are still missing, and report for each version its rows, sales, new keys and corrections.

    A month without loads has the same rows as the one before.
    """
    publish_new_versions(spark, base)
    span = table(spark, base, "store_sales").agg(F.trunc(F.min("loaded_at"), "month").alias("a"), F.trunc(F.max("loaded_at"), "month").alias("b"))
    months = span.where("a is not null").select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("version"))
    changes = sales_changes(spark, base)
    if changes is None:
        return months.select("version", F.lit(0).cast("long").alias("rows"), F.lit(0.0).alias("total_sales"), *[F.lit(0).cast("long").alias(c) for c in ("added", "corrected")])
    values = F.struct(*[c for c in changes.columns if c not in (*SALES_KEYS, "version", "loaded_at")])
    before = F.lag(values).over(Window.partitionBy(*SALES_KEYS).orderBy("version"))
    steps = changes.select("version", values.alias("now"), before.alias("before"))
    per_month = steps.groupBy("version").agg(
        F.count_if(F.col("before").isNull()).alias("added"), F.count_if(F.col("before").isNotNull() & (F.col("now") != F.col("before"))).alias("corrected"),
        F.sum(F.coalesce("now.total_sales", F.lit(0.0)) - F.coalesce("before.total_sales", F.lit(0.0))).alias("more"))
    so_far = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    return months.join(per_month, "version", "left").na.fill(0).select(
        "version", F.sum("added").over(so_far).alias("rows"), F.sum("more").over(so_far).alias("total_sales"), "added", "corrected")
