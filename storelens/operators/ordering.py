"""Sorting, ranking and limits without single-task global windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_positions(df: DataFrame, bucket: Column | str, order: list, name: str = "position") -> DataFrame:
    """Zero-based position of every row in a total order, computed bucket by bucket.

    ``bucket`` must be a coarse prefix of the order (for example the date when
    ordering by date, store, category). Rows are counted per bucket; the running
    offsets are computed on that small count table (one row per bucket) and
    broadcast back; inside a bucket a partitioned ``row_number`` finishes the job.
    No step sorts the whole table in one task.
    """
    bcol = F.col(bucket) if isinstance(bucket, str) else bucket
    tagged = df.withColumn("_bucket", bcol)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        F.col("_bucket").alias("_obucket"),
        F.coalesce(F.sum("_n").over(Window.orderBy(F.col("_bucket").asc_nulls_last())
                                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    w = Window.partitionBy("_bucket").orderBy(*order)
    joined = tagged.join(F.broadcast(offsets), on=F.col("_bucket").eqNullSafe(F.col("_obucket")))
    return joined.select(*df.columns, (F.col("_offset") + F.row_number().over(w) - 1).alias(name))


def top_n_per_group(df: DataFrame, keys: list[str], order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``; ``rank`` counts from 1.

    ``row_number() <= n`` is planned as a group limit, which keeps at most ``n``
    rows per group before the shuffle, so a hot group costs no more than others.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def top_values(df: DataFrame, keys: list[str], value: str, n: int, out: str) -> DataFrame:
    """Per group, the ``n`` most frequent non-null values of ``value`` (ties by value) as an array."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = top_n_per_group(counts, keys, [F.col("_c").desc(), F.col(value)], n, "_r")
    return ranked.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col("_r"), F.col(value).alias("v")))),
                    lambda s: s["v"]).alias(out))
