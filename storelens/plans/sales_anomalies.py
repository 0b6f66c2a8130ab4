"""Days on which a store's category sold far more or less than it had lately."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.plans.inputs import sales_input
from storelens.plans.sales_reports import CURRENT_SALES_CTE

#: Makes the median distance of normally distributed values comparable with their standard deviation.
NORMAL_SCALE = 0.6745

SALES_ANOMALIES_SQL = CURRENT_SALES_CTE.rstrip() + """,
recent AS (
  SELECT date, store_id, category, total_sales, list(total_sales) OVER (
    PARTITION BY store_id, category ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS before
  FROM current_sales WHERE total_sales IS NOT NULL),
centred AS (SELECT *, list_aggregate(before, 'median') AS expected FROM recent WHERE len(before) >= 7),
spread AS (SELECT *, list_aggregate(list_transform(before, lambda x: abs(x - expected)), 'median') AS spread FROM centred),
scored AS (SELECT *, 0.6745 * (total_sales - expected) / spread AS score FROM spread WHERE spread > 0)
SELECT date, store_id, category, total_sales, expected, score, CASE WHEN score > 0 THEN 'high' ELSE 'low' END AS kind
FROM scored WHERE abs(score) > 3.5
"""


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def median(values: Column) -> Column:
    """The median of a non-empty array without nulls."""
    def middle(ordered: Column) -> Column:
        n = F.size(ordered)
        return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2

    return once(F.sort_array(values), middle)


def find_anomalies(sales: DataFrame, window: int = 28, least: int = 7, limit: float = 3.5) -> DataFrame:
    """Compare each row with the ``window`` rows of its series before it, by median and median distance from it.

    Rows without sales are left out. A row with fewer than ``least`` rows before it, or with
    equal sales in most of them, is not judged. Only arrays of one window are kept per row.
    """
    before = Window.partitionBy("store_id", "category").orderBy("date").rowsBetween(-window, -1)
    recent = sales.select("date", "store_id", "category", "total_sales").where(F.col("total_sales").isNotNull()).withColumn("_before", F.collect_list("total_sales").over(before))

    def judged(expected: Column) -> Column:
        spread = median(F.transform("_before", lambda x: F.abs(x - expected)))
        score = once(spread, lambda s: F.when(s > 0, NORMAL_SCALE * (F.col("total_sales") - expected) / s))
        return F.struct(expected.alias("expected"), score.alias("score"))

    # As the one element of an array, a row's judgement is made once and not again for each condition on it.
    scored = recent.where(F.size("_before") >= least).select("date", "store_id", "category", "total_sales", F.inline(
        F.filter(F.array(once(median(F.col("_before")), judged)), lambda j: F.abs(j["score"]) > limit)))
    return scored.withColumn("kind", F.when(F.col("score") > 0, "high").otherwise("low"))


def sales_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Unusual days of every store and category in the current sales."""
    return find_anomalies(sales_input(spark, base))
