"""Cleaning and encoding operators for the sales and review fact tables.

``current_sales`` and ``valid_reviews`` are the two entry points most jobs start
from: they fix spelling of categories, turn NaN into null, drop exact repeats and
(for sales) keep only the latest load of each (date, store, category) key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import calendar
from storelens.functions.text import is_blank, word_count
from storelens.operators.ordering import global_positions
from storelens.operators.quantiles import exact_quantiles

# Canonical spellings of the sales categories.
SALES_CATEGORIES = ["Electronics", "Clothing", "Groceries", "Home Goods", "Beauty"]
# Canonical spellings of the review categories.
REVIEW_CATEGORIES = ["Audio", "Laptops", "Smart Home", "Smartphones", "Wearables"]
# Allowed values of the sales dimensions.
WEATHER_VALUES = ["Sunny", "Cloudy", "Rainy", "Snowy", "Windy"]
PROMOTION_VALUES = ["None", "Discount", "BOGO", "Clearance", "Holiday", "Seasonal", "Flash Sale"]
AGE_GROUPS = ["18-24", "25-34", "35-44", "45-54", "55+"]
SENTIMENTS = ["positive", "neutral", "negative"]

SALES_MEASURES = ["num_customers", "total_sales", "online_sales", "in_store_sales",
                  "avg_transaction", "return_rate"]
SALES_KEYS = ["date", "store_id", "category"]
SALES_DIMENSIONS = ["store_id", "category", "weather", "promotion", "dominant_age_group"]


def canonical(col, values: list[str]) -> Column:
    """Trimmed, case-insensitive match of ``col`` to a canonical spelling, else null."""
    key = F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
    expr = None
    for v in values:
        expr = (F.when(key == v.lower(), F.lit(v)) if expr is None
                else expr.when(key == v.lower(), F.lit(v)))
    return expr


def nan_to_null(col: str) -> Column:
    return F.nanvl(F.col(col), F.lit(None).cast("double")).alias(col)


def current_sales(raw: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """The sales rows that count: canonical category, NaN as null, latest load per key.

    One aggregate per (date, store_id, category): every column takes its value
    from the latest ``loaded_at``; when several rows landed at that same moment
    (exact repeats, or copies with missing values) a non-null value wins, then
    the smallest. Because each column is its own aggregate, a report that needs
    three measures only reads and shuffles those columns. With ``per``, the latest load
    counts within each value of those columns.
    """
    keys = [*SALES_KEYS, *per]
    cols = []
    for name in raw.columns:
        if name == "category":
            cols.append(canonical("category", SALES_CATEGORIES).alias("category"))
        elif name in SALES_MEASURES:
            cols.append(nan_to_null(name))
        else:
            cols.append(F.col(name))
    df = raw.select(*cols).where(F.col("category").isNotNull())
    newest_first = -F.unix_micros(F.col("loaded_at").cast("timestamp"))
    values = [c for c in df.columns if c not in [*keys, "loaded_at"]]
    picked = [F.min(F.struct(newest_first.alias("t"), F.col(c).isNull().alias("n"), F.col(c).alias("v")))["v"]
              .alias(c) for c in values]
    agg = df.groupBy(*keys).agg(F.max("loaded_at").alias("loaded_at"), *picked)
    return agg.select(*df.columns)


def parse_rating(col="rating") -> Column:
    """Trimmed rating text that is exactly one digit 1-5, as int; otherwise null."""
    t = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(t.rlike(r"^[1-5]$"), t.cast("int"))


def parse_day(col="date") -> Column:
    """A ``yyyy-MM-dd`` day of the calendar, otherwise null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def distinct_values(raw: DataFrame, *values: Column) -> DataFrame:
    """``values`` of each distinct row of ``raw``.

    A SHA-256 of the whole row tells exact repeats, so that no step has to hold the other
    columns, long texts above all.
    """
    texts = [F.col(c).cast("string") for c in raw.columns]
    # With its length before it, no value can run into the next.
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return raw.select(*values, F.unhex(F.sha2(F.concat(*parts), 256)).alias("_row")).distinct().drop("_row")


def valid_reviews(raw: DataFrame, *columns: str) -> DataFrame:
    """Distinct review rows with a parsed rating, a parsed review day and a canonical category.

    Reused review ids stay separate rows; only exact repeats collapse.
    Output columns: review_id, product, category, rating (int), review_text,
    feature_mentioned, attribute_mentioned, review_date (date), sentiment, received_at; or
    only ``columns`` of them, which takes far less memory without the text.
    """
    values = {
        "review_id": F.col("review_id"), "product": F.col("product"),
        "category": F.coalesce(canonical("category", REVIEW_CATEGORIES), F.trim("category")),
        "rating": parse_rating("rating"), "review_text": F.col("review_text"),
        "feature_mentioned": F.col("feature_mentioned"), "attribute_mentioned": F.col("attribute_mentioned"),
        "review_date": parse_day("date"), "sentiment": F.col("sentiment"), "received_at": F.col("received_at"),
    }
    if columns:
        return distinct_values(raw, *[values[c].alias(c) for c in columns])
    return raw.distinct().select(*[value.alias(c) for c, value in values.items()])


def impute(df: DataFrame, numeric: list[str], categorical: list[str],
           constants: dict | None = None) -> DataFrame:
    """Fill numeric nulls with the exact table-wide median and string nulls with the mode.

    The mode is the most frequent value, the smallest on a tie. All statistics
    are single rows that are joined back as broadcasts.
    """
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in numeric])))
    medians = exact_quantiles(cells, "name", "value", [0.5]).agg(
        *[F.max(F.when(F.col("name") == c, F.get("quantiles", 0))).alias(f"_med_{c}") for c in numeric])
    modes = df.agg(*[F.mode(c, True).alias(f"_mode_{c}") for c in categorical])
    out = df.crossJoin(F.broadcast(medians)).crossJoin(F.broadcast(modes))
    filled = []
    for c in df.columns:
        if c in numeric:
            filled.append(F.coalesce(F.col(c), F.col(f"_med_{c}")).alias(c))
        elif c in categorical:
            filled.append(F.coalesce(F.col(c), F.col(f"_mode_{c}")).alias(c))
        elif constants and c in constants:
            filled.append(F.coalesce(F.col(c), F.lit(constants[c])).alias(c))
        else:
            filled.append(F.col(c))
    return out.select(*filled)


def clean_sales(current: DataFrame) -> DataFrame:
    """Impute current sales and add year, month, day_of_week (Monday 0) and is_weekend."""
    body = current.drop("loaded_at")
    filled = impute(body, SALES_MEASURES, ["weather", "promotion", "dominant_age_group"],
                    constants={"special_event": False})
    return filled.select(
        "date", "store_id", "category", "weather", "promotion", "special_event",
        "dominant_age_group", "num_customers", "total_sales", "online_sales",
        "in_store_sales", "avg_transaction", "return_rate",
        F.year("date").alias("year"), F.month("date").alias("month"),
        calendar.weekday0("date").alias("day_of_week"),
        calendar.is_weekend("date").alias("is_weekend"),
    )


def min_max_scale(df: DataFrame, cols: list[str], suffix: str = "_normalized") -> DataFrame:
    """Add ``<col>_normalized`` = (x - min) / (max - min), 0.0 for a constant column."""
    stats = df.agg(*[F.min(c).alias(f"_min_{c}") for c in cols],
                   *[F.max(c).alias(f"_max_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(stats))
    scaled = []
    for c in cols:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        scaled.append(F.when(F.col(c).isNull(), None)
                      .when(hi == lo, F.lit(0.0))
                      .otherwise((F.col(c) - lo) / (hi - lo)).alias(c + suffix))
    return out.select(*df.columns, *scaled)


def standardize(df: DataFrame, cols: list[str], fill_null: float | None = 0.0) -> DataFrame:
    """Z-scores with the population deviation; 0 for a constant column.

    Nulls become ``fill_null`` after scaling (0 is the column mean).
    """
    stats = df.agg(*[F.avg(c).alias(f"_avg_{c}") for c in cols],
                   *[F.stddev_pop(c).alias(f"_sd_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(stats))
    scaled = []
    for c in cols:
        z = F.when(F.col(f"_sd_{c}") > 0, (F.col(c) - F.col(f"_avg_{c}")) / F.col(f"_sd_{c}")).otherwise(F.lit(0.0))
        if fill_null is not None:
            z = F.coalesce(z, F.lit(fill_null))
        scaled.append(z.alias(c))
    return out.select(*[c for c in df.columns if c not in cols], *scaled)


def product_ids(reviews: DataFrame, order_col: str = "received_at") -> DataFrame:
    """Stable product ids P001, P002, ... in order of first appearance, ties by name.

    One row per product name: product, product_id, first_category, first_received.
    The per-product aggregate is small (one row per product), so the global rank
    runs over products, never over reviews.
    """
    firsts = (reviews.groupBy("product")
              .agg(F.min(F.struct(F.col(order_col), F.trim("category").alias("c"))).alias("_f"))
              .select("product", F.col(f"_f.{order_col}").alias("first_received"),
                      F.col("_f.c").alias("first_category")))
    ranked = global_positions(firsts, F.to_date("first_received"),
                              [F.col("first_received").asc_nulls_last(), F.col("product")])
    return ranked.select(
        "product",
        F.format_string("P%03d", F.col("position") + 1).alias("product_id"),
        "first_category", "first_received",
    )


def drop_short_text(df: DataFrame, text_col: str = "review_text", min_words: int = 3,
                    out_col: str = "text") -> DataFrame:
    """Keep rows whose lower-cased text has at least ``min_words`` words; adds the lower-cased text."""
    lowered = F.lower(F.col(text_col))
    return (df.where(~is_blank(text_col) & (word_count(lowered) >= min_words))
            .withColumn(out_col, lowered))


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.dropna(subset=cols)
