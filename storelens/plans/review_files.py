"""Loading reviews that arrive as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.schemas import PRODUCT_REVIEWS
from storelens.sources.tables import read_records


def load_review_files(spark: SparkSession, paths: dict[str, str], to: str) -> DataFrame:
    """Load review files (a path for each source name) into one table at ``to``, and return that table.

    Each row has its ``source``, the columns of a review as delivered, and ``broken_line``:
    the text of a line that is no review, null otherwise. Repeated records stay repeated.
    """
    for number, (source, path) in enumerate(paths.items()):
        rows = read_records(spark, path, PRODUCT_REVIEWS).select(F.lit(source).alias("source"), "*")
        rows.write.mode("append" if number else "overwrite").parquet(to)
    return spark.read.parquet(to)
