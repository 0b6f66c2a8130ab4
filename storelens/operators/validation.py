"""Row validation: tag each raw row with the rules it breaks, for counting or quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.text import is_blank
from storelens.operators.cleaning import (AGE_GROUPS, PROMOTION_VALUES, REVIEW_CATEGORIES, SALES_CATEGORIES,
                                          SALES_MEASURES, SENTIMENTS, WEATHER_VALUES)

SALES_RULES = ["missing_required", "bad_category", "bad_weather", "bad_promotion", "bad_age_group",
               "null_measure", "negative_sales", "channel_mismatch"]
REVIEW_RULES = ["bad_rating", "blank_text", "bad_date", "bad_sentiment", "bad_category", "repeated_id"]

# Largest allowed gap between online + in-store and total sales.
CHANNEL_TOLERANCE = 0.01


def _not_in(col: str, values: list[str]) -> Column:
    """True when a non-null value is outside the allowed list (null is not a violation)."""
    return F.col(col).isNotNull() & ~F.col(col).isin(values)


def _violations(rules: dict[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))


def sales_rules() -> dict[str, Column]:
    def bad(c):
        return F.col(c).isNull() | F.isnan(F.col(c))
    on, ins, tot = F.col("online_sales"), F.col("in_store_sales"), F.col("total_sales")
    return {
        "missing_required": F.col("date").isNull() | F.col("store_id").isNull() | F.col("category").isNull(),
        "bad_category": F.col("category").isNull() | ~F.col("category").isin(SALES_CATEGORIES),
        "bad_weather": _not_in("weather", WEATHER_VALUES),
        "bad_promotion": _not_in("promotion", PROMOTION_VALUES),
        "bad_age_group": _not_in("dominant_age_group", AGE_GROUPS),
        "null_measure": F.greatest(*[bad(c) for c in SALES_MEASURES]),
        "negative_sales": F.coalesce((tot < 0) | (on < 0) | (ins < 0), F.lit(False))
        | F.coalesce(tot < 0, F.lit(False)) | F.coalesce(on < 0, F.lit(False)) | F.coalesce(ins < 0, F.lit(False)),
        "channel_mismatch": F.coalesce(F.abs(on + ins - tot) > CHANNEL_TOLERANCE, F.lit(False)),
    }


def tag_sales(raw: DataFrame) -> DataFrame:
    """Adds ``violations``: the names of the sales rules each row breaks."""
    return raw.withColumn("violations", _violations(sales_rules()))


def tag_reviews(raw: DataFrame) -> DataFrame:
    """Adds ``violations``: the names of the review rules each row breaks.

    ``repeated_id`` marks every row whose review id is held by more than one
    distinct row; the ids come from one aggregate over distinct rows.
    """
    reused = (raw.distinct().groupBy("review_id").agg(F.count(F.lit(1)).alias("_n"))
              .where("_n > 1").select("review_id", F.lit(True).alias("_reused")))
    rating = F.trim(F.col("rating"))
    day_ok = F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(F.col("date"), "yyyy-MM-dd").isNotNull()
    rules = {
        "bad_rating": F.col("rating").isNull() | ~rating.rlike(r"^[1-5]$"),
        "blank_text": is_blank("review_text"),
        "bad_date": F.col("date").isNull() | ~F.coalesce(day_ok, F.lit(False)),
        "bad_sentiment": F.col("sentiment").isNull() | ~F.col("sentiment").isin(SENTIMENTS),
        "bad_category": F.col("category").isNull() | ~F.col("category").isin(REVIEW_CATEGORIES),
        "repeated_id": F.coalesce(F.col("_reused"), F.lit(False)),
    }
    return raw.join(reused, "review_id", "left").withColumn("violations", _violations(rules)).drop("_reused")


def count_by_rule(tagged: DataFrame, rules: list[str]) -> DataFrame:
    """Rows breaking each rule, zero-filled over the rule list."""
    counts = tagged.agg(*[F.count_if(F.array_contains("violations", r)).alias(r) for r in rules])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("rows"))
                                             for r in rules])))
