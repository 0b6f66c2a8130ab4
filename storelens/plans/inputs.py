"""Loading the cleaned inputs every job starts from."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from storelens.operators.cleaning import current_sales, valid_reviews
from storelens.sources.tables import read_table


def sales_input(spark: SparkSession, base: str) -> DataFrame:
    """Current sales rows of the ``store_sales`` table in ``base``."""
    return current_sales(read_table(spark, base, "store_sales"))


def reviews_input(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Valid review rows of the ``product_reviews`` table in ``base``, with all columns or only those named."""
    return valid_reviews(read_table(spark, base, "product_reviews"), *columns)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result once to the shared checkpoint folder and read it back.

    Used when a job reads the same cleaned input in several branches: the input
    is computed once (one distinct or dedupe shuffle instead of one per branch),
    and the lineage is cut, so a lost executor only re-reads checkpoint files.
    """
    from storelens.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def side_by_side(spark: SparkSession, jobs: list[Callable]) -> list:
    """The results of jobs that run at the same time, so that one uses the cores that the short steps of another leave idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]
