"""Declared schemas of the raw tables. Reads never infer types."""

from pyspark.sql import types as T

STORE_SALES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("weather", T.StringType()),
    T.StructField("promotion", T.StringType()),
    T.StructField("special_event", T.BooleanType()),
    T.StructField("dominant_age_group", T.StringType()),
    T.StructField("num_customers", T.DoubleType()),
    T.StructField("total_sales", T.DoubleType()),
    T.StructField("online_sales", T.DoubleType()),
    T.StructField("in_store_sales", T.DoubleType()),
    T.StructField("avg_transaction", T.DoubleType()),
    T.StructField("return_rate", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

PRODUCT_REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("feature_mentioned", T.StringType()),
    T.StructField("attribute_mentioned", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

QUESTIONS = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("asked_at", T.TimestampNTZType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("products", T.ArrayType(T.StringType())),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("max_results", T.IntegerType()),
])

SALES_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("forecast_days", T.IntegerType()),
])

REVIEW_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("min_rating", T.IntegerType()),
    T.StructField("sentiment", T.StringType()),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("store_ids", T.ArrayType(T.StringType())),
    T.StructField("categories", T.ArrayType(T.StringType())),
])

PRODUCT_PAIRS = T.StructType([
    T.StructField("pair_id", T.LongType()),
    T.StructField("product_a", T.StringType()),
    T.StructField("product_b", T.StringType()),
])

HOLIDAY_CALENDAR = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("holiday_date", T.DateType()),
    T.StructField("holiday_name", T.StringType()),
    T.StructField("observed", T.BooleanType()),
])

SEGMENT_NAMES = T.StructType([
    T.StructField("segment_id", T.IntegerType()),
    T.StructField("segment_name", T.StringType()),
    T.StructField("advice", T.StringType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

TABLES = {
    "store_sales": STORE_SALES,
    "product_reviews": PRODUCT_REVIEWS,
    "questions": QUESTIONS,
    "sales_requests": SALES_REQUESTS,
    "review_requests": REVIEW_REQUESTS,
    "forecast_requests": FORECAST_REQUESTS,
    "product_pairs": PRODUCT_PAIRS,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "segment_names": SEGMENT_NAMES,
    "embeddings": EMBEDDINGS,
}
