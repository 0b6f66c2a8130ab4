"""Encodings and derived columns: one-hot flags, ordinal codes, interactions and sales ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The most distinct values a column may have to be one-hot encoded into separate columns.
MAX_ONE_HOT_VALUES = 1000


def one_hot(df: DataFrame, cols: list[str], keep: bool = False) -> DataFrame:
    """One ``<col>_<value>`` 0/1 column per sorted distinct value; null or unseen gives all zeros.

    The distinct values are a small aggregate brought to the driver to name the
    columns; a column with more than ``MAX_ONE_HOT_VALUES`` values is rejected.
    """
    out = df
    for c in cols:
        values = [r[0] for r in df.select(c).where(F.col(c).isNotNull()).distinct()
                  .orderBy(c).limit(MAX_ONE_HOT_VALUES + 1).collect()]
        if len(values) > MAX_ONE_HOT_VALUES:
            raise ValueError(f"{c} has more than {MAX_ONE_HOT_VALUES} values")
        flags = [F.when(F.col(c) == v, 1).otherwise(0).alias(f"{c}_{v}") for v in values]
        out = out.select(*[x for x in out.columns if keep or x != c], *flags)
    return out


def ordinal_codes(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Zero-based code of each value in sorted order; null gets -1."""
    codes = (df.select(col).where(F.col(col).isNotNull()).distinct()
             .select(col, (F.row_number().over(Window.orderBy(col)) - 1).cast("int").alias("_code")))
    joined = df.join(F.broadcast(codes), col, "left")
    return joined.withColumn(out or f"{col}_encoded", F.coalesce("_code", F.lit(-1))).drop("_code")


def interactions(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """``<a>_<b>_product`` for two numeric columns, ``<a>_<b>_combined`` text otherwise; absent pairs skipped."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    numeric = (T.NumericType, T.BooleanType)
    cols = []
    for a, b in pairs:
        if a not in types or b not in types:
            continue
        if isinstance(types[a], numeric) and isinstance(types[b], numeric):
            cols.append((F.col(a).cast("double") * F.col(b).cast("double")).alias(f"{a}_{b}_product"))
        else:
            cols.append(F.concat_ws("_", F.col(a).cast("string"), F.col(b).cast("string")).alias(f"{a}_{b}_combined"))
    return df.select("*", *cols)


def sales_ratios(sales: DataFrame) -> DataFrame:
    """Channel shares, sales per customer, return value, net sales and guarded ratios per row.

    Shares and per-customer values are null when undefined; the guarded ratios
    used for clustering are 0 instead.
    """
    tot, cust = F.col("total_sales"), F.col("num_customers")
    return sales.select(
        "*",
        F.when(tot != 0, F.col("online_sales") / tot).alias("online_sales_pct"),
        F.when(tot != 0, F.col("in_store_sales") / tot).alias("in_store_sales_pct"),
        F.when(cust != 0, tot / cust).alias("sales_per_customer"),
        (tot * F.col("return_rate")).alias("return_value"),
        (tot - tot * F.col("return_rate")).alias("net_sales"),
        F.coalesce(F.when(cust > 0, tot / cust), F.lit(0.0)).alias("price_per_customer"),
        F.coalesce(F.when(tot > 0, F.col("online_sales") / tot), F.lit(0.0)).alias("online_ratio"),
        ((F.weekday("date") >= 5) & F.col("promotion").isNotNull() & (F.col("promotion") != "None"))
        .alias("weekend_promotion"))
