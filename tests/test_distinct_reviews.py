import datetime

from storelens.operators.cleaning import valid_reviews
from storelens.sources.schemas import PRODUCT_REVIEWS

AT = datetime.datetime(2024, 1, 1, 0, 0, 0, 1)
#: Made-up reviews; the first comes twice, the others differ from one another in one place or in where a value ends.
ROWS = [
    ("1", "Lamp", " audio ", "5", "good", "price", None, "2024-01-01", "positive", AT),
    ("1", "Lamp", " audio ", "5", "good", "price", None, "2024-01-01", "positive", AT),
    ("1", "Lamp", " audio ", "5", "good", "price", "-", "2024-01-01", "positive", AT),
    ("1", "Lamp", " audio ", "5", "good", "price", "", "2024-01-01", "positive", AT),
    ("1", "Lamp", " audio ", "5", "goodp", "rice", None, "2024-01-01", "positive", AT),
    ("1", "Lamp", " audio ", "5", None, "price", None, "2024-01-01", "positive", AT),
    ("1", "Lamp", " audio ", "5", "good", "price", None, "2024-01-01", "positive", AT.replace(microsecond=2)),
]


def test_single_columns_keep_one_value_per_distinct_review(spark):
    raw = spark.createDataFrame(ROWS, PRODUCT_REVIEWS)
    some = valid_reviews(raw, "category", "rating", "review_date")
    whole = valid_reviews(raw).select("category", "rating", "review_date")
    assert sorted(some.collect()) == sorted(whole.collect()) == [("Audio", 5, datetime.date(2024, 1, 1))] * 6
    grouped = [line for line in some._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
    assert grouped and not any("review_text" in line for line in grouped)
