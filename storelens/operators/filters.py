"""Declarative filters: a spec of ranges, lists and equalities becomes one pushed-down ``where``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WILDCARDS = ("All", "all")


def apply_filters(df: DataFrame, spec: dict) -> DataFrame:
    """AND over columns: a (low, high) pair is an inclusive range, a list is membership, a scalar is
    equality; None, an empty list and 'All' do nothing."""
    cond = F.lit(True)
    for col, value in spec.items():
        if value is None or value in WILDCARDS or (isinstance(value, list) and not value):
            continue
        if isinstance(value, tuple) and len(value) == 2:
            cond = cond & F.col(col).between(value[0], value[1])
        elif isinstance(value, list):
            cond = cond & F.col(col).isin(value)
        else:
            cond = cond & (F.col(col) == value)
    return df.where(cond)


def sales_history(sales: DataFrame, start, end, stores=None, categories=None) -> tuple[DataFrame, DataFrame]:
    """An inclusive date slice with optional store and category lists, and its row, store and category counts."""
    rows = apply_filters(sales, {"date": (start, end), "store_id": stores, "category": categories})
    counts = rows.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("store_id").alias("stores"),
                      F.countDistinct("category").alias("categories"))
    return rows, counts


def filter_reviews(reviews: DataFrame, start, end, product: str = "all", min_rating: int = 1,
                   sentiment: str = "all") -> DataFrame:
    """Reviews in an inclusive day range with a rating floor and optional product and label."""
    if end < start:
        raise ValueError("end date precedes start date")
    cond = F.col("review_date").between(start, end) & (F.col("rating") >= min_rating)
    if product.lower() != "all":
        cond = cond & (F.col("product") == product)
    if sentiment.lower() != "all":
        cond = cond & (F.lower("sentiment") == sentiment.lower())
    return reviews.where(cond)
