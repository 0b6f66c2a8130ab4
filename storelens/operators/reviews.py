"""Review mining operators over valid reviews (see ``cleaning.valid_reviews``).

Per-product results group on ``product``; one product may hold a large share of
all reviews, so every per-product step is an aggregate with partial (map-side)
combining or a group limit, never a collection of a product's raw rows, except
``detail`` whose output is by definition the full nested list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import calendar
from storelens.functions.text import is_blank
from storelens.operators.cleaning import SENTIMENTS
from storelens.operators.ordering import top_n_per_group, top_values


def _count_label(label: str, col: str = "sentiment"):
    return F.count_if(F.col(col) == label)


def kpis(reviews: DataFrame) -> DataFrame:
    """Review count, mean rating, percent positive and the most mentioned feature."""
    return reviews.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("mean_rating"),
        (F.lit(100.0) * _count_label("positive") / F.count(F.lit(1))).alias("pct_positive"),
        F.mode("feature_mentioned", True).alias("top_feature"))


def value_counts(reviews: DataFrame, top_features: int = 10) -> DataFrame:
    """Count and share per rating, per sentiment and per top feature, in one long table."""
    pairs = F.array(
        F.struct(F.lit("rating").alias("column_name"), F.col("rating").cast("string").alias("value")),
        F.struct(F.lit("sentiment").alias("column_name"), F.col("sentiment").alias("value")),
        F.struct(F.lit("feature_mentioned").alias("column_name"), F.col("feature_mentioned").alias("value")))
    counts = (reviews.select(F.inline(pairs)).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    w_all = Window.partitionBy("column_name")
    w_rank = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value"))
    ranked = counts.select("*", F.sum("count").over(w_all).alias("_total"),
                           F.row_number().over(w_rank).alias("_r"))
    return (ranked.where((F.col("column_name") != "feature_mentioned") | (F.col("_r") <= top_features))
            .select("column_name", "value", "count", (F.col("count") / F.col("_total")).alias("share")))


def sentiment_mix(reviews: DataFrame, by: str = "category") -> DataFrame:
    """Entity x sentiment counts, zero-filled over the three labels, with row shares."""
    agg = reviews.groupBy(by).agg(*[_count_label(s).alias(s) for s in SENTIMENTS])
    total = sum((F.col(s) for s in SENTIMENTS), F.lit(0))
    cells = F.array(*[F.struct(F.lit(s).alias("sentiment"), F.col(s).alias("count")) for s in SENTIMENTS])
    return agg.select(by, F.inline(cells), total.alias("_t")).select(
        by, "sentiment", "count", F.when(F.col("_t") > 0, F.col("count") / F.col("_t")).alias("share"))


def mention_sentiment(reviews: DataFrame, col: str = "feature_mentioned", out: str = "feature") -> DataFrame:
    """Per mentioned feature: mentions, label counts and fractions, (positive - negative) / total."""
    agg = (reviews.where(F.col(col).isNotNull() & F.col("sentiment").isNotNull())
           .groupBy(F.col(col).alias(out))
           .agg(F.count(F.lit(1)).alias("total_mentions"), *[_count_label(s).alias(s) for s in SENTIMENTS]))
    return agg.select(
        out, "total_mentions", *SENTIMENTS,
        *[(F.col(s) / F.col("total_mentions")).alias(f"{s}_pct") for s in SENTIMENTS],
        ((F.col("positive") - F.col("negative")) / F.col("total_mentions")).alias("sentiment_score"))


def rating_summary(reviews: DataFrame, by: str = "category") -> DataFrame:
    """Per group: mean rating, count, label counts, positive ratio; ranked best first."""
    agg = reviews.groupBy(by).agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("reviews"),
        *[_count_label(s).alias(s) for s in SENTIMENTS])
    w = Window.orderBy(F.col("mean_rating").desc_nulls_last(), F.col(by))
    return agg.select("*", (F.col("positive") / F.col("reviews")).alias("positive_ratio"),
                      F.row_number().over(w).cast("int").alias("rank"))


def trend(reviews: DataFrame) -> DataFrame:
    """Per month of the review day: count, mean rating and count per label."""
    return (reviews.where(F.col("review_date").isNotNull())
            .groupBy(calendar.month_start("review_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating"),
                 *[_count_label(s).alias(s) for s in SENTIMENTS]))


def mention_cooccurrence(reviews: DataFrame, top: int = 10) -> DataFrame:
    """Feature x attribute counts with row shares, cut to the most frequent values on each axis.

    Shares are computed before the cut. The cut lists are small (``top`` values)
    and are applied with broadcast semi joins.
    """
    pairs = (reviews.where(F.col("feature_mentioned").isNotNull() & F.col("attribute_mentioned").isNotNull())
             .groupBy(F.col("feature_mentioned").alias("feature"), F.col("attribute_mentioned").alias("attribute"))
             .agg(F.count(F.lit(1)).alias("count")))
    shared = pairs.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("feature")))

    def top_of(col: str) -> DataFrame:
        totals = pairs.groupBy(col).agg(F.sum("count").alias("_n"))
        return totals.orderBy(F.col("_n").desc(), F.col(col)).limit(top).select(col)

    return (shared.join(F.broadcast(top_of("feature")), "feature", "left_semi")
            .join(F.broadcast(top_of("attribute")), "attribute", "left_semi")
            .select("feature", "attribute", "count", "share"))


def product_stats(reviews: DataFrame) -> DataFrame:
    """One row per product: earliest category, mean rating, count and label counts."""
    return reviews.groupBy("product").agg(
        F.min(F.struct("received_at", "category")).alias("_first"),
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("reviews"),
        *[_count_label(s).alias(s) for s in SENTIMENTS],
    ).select("product", F.col("_first.category").alias("category"), "mean_rating", "reviews", *SENTIMENTS)


def catalog(reviews: DataFrame, ids: DataFrame, category: str | None = None,
            min_rating: int | None = None) -> DataFrame:
    """Product list with id, earliest category, rounded mean rating, count and label shares."""
    kept = reviews if min_rating is None else reviews.where(F.col("rating") >= min_rating)
    stats = product_stats(kept)
    if category is not None:
        stats = stats.where(F.lower(F.col("category")) == category.lower())
    return stats.join(ids.select("product", "product_id"), "product", "left").select(
        "product", "product_id", "category", F.round("mean_rating", 2).alias("average_rating"),
        F.col("reviews").alias("review_count"),
        *[(F.col(s) / F.col("reviews")).alias(f"{s}_share") for s in SENTIMENTS])


def detail(reviews: DataFrame) -> DataFrame:
    """Per product: name, earliest category, mean rating and every review as a nested list."""
    return reviews.groupBy("product").agg(
        F.min(F.struct("received_at", "category")).alias("_first"),
        F.avg("rating").alias("average_rating"),
        F.array_sort(F.collect_list(F.struct("received_at", "review_id", "review_text", "rating"))).alias("_r"),
    ).select("product", F.col("_first.category").alias("category"), "average_rating",
             F.transform("_r", lambda r: F.struct(r["review_id"].alias("review_id"),
                                                  r["review_text"].alias("review_text"),
                                                  r["rating"].alias("rating"))).alias("reviews"))


def newest_per_product(reviews: DataFrame, n: int = 10) -> DataFrame:
    dated = reviews.where(F.col("review_date").isNotNull())
    order = [F.col("review_date").desc(), F.col("received_at").desc(), F.col("review_id").desc(),
             F.col("review_text").desc_nulls_last()]
    return top_n_per_group(dated, ["product"], order, n).select(
        "product", "rank", "review_id", F.col("review_date").alias("review_day"))


def activity(reviews: DataFrame) -> DataFrame:
    """Per product and month: reviews, mean rating, running total and the month's dense rank."""
    monthly = (reviews.where(F.col("review_date").isNotNull())
               .groupBy("product", calendar.month_start("review_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating")))
    running = Window.partitionBy("product").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    by_month = Window.partitionBy("month").orderBy(F.col("reviews").desc())
    return monthly.select("product", "month", "reviews", "mean_rating",
                          F.sum("reviews").over(running).alias("cumulative_reviews"),
                          F.dense_rank().over(by_month).cast("int").alias("rank"))


def strengths_weaknesses(reviews: DataFrame, products: int = 5, n: int = 3) -> DataFrame:
    """For the best-rated products, the commonest features and attributes by side."""
    best = (reviews.groupBy("product").agg(F.avg("rating").alias("_m"))
            .orderBy(F.col("_m").desc_nulls_last(), F.col("product")).limit(products).select("product"))
    picked = reviews.join(F.broadcast(best), "product", "left_semi").where(
        F.col("sentiment").isin("positive", "negative"))
    kinds = F.array(F.struct(F.lit("feature").alias("kind"), F.col("feature_mentioned").alias("value")),
                    F.struct(F.lit("attribute").alias("kind"), F.col("attribute_mentioned").alias("value")))
    counts = (picked.select("product", F.col("sentiment").alias("side"), F.inline(kinds))
              .where(F.col("value").isNotNull())
              .groupBy("product", "side", "kind", "value").agg(F.count(F.lit(1)).alias("count")))
    return top_n_per_group(counts, ["product", "side", "kind"], [F.col("count").desc(), F.col("value")], n).select(
        "product", "side", "kind", "rank", "value", "count")


def context(reviews: DataFrame, n: int = 3) -> DataFrame:
    """Per product retrieval context: facts, count maps and best and worst review texts."""
    stats = product_stats(reviews).select("product", "category", "mean_rating", "reviews")

    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("value"))
                      for k, c in [("sentiments", "sentiment"), ("features", "feature_mentioned"),
                                   ("attributes", "attribute_mentioned")]])
    counts = (reviews.select("product", F.inline(kinds)).where(F.col("value").isNotNull())
              .groupBy("product", "kind", "value").agg(F.count(F.lit(1)).alias("_c")))
    # One partially aggregated pass builds all three count maps.
    def kind_map(kind: str):
        picked = F.filter("_all", lambda e: e["kind"] == F.lit(kind))
        entries_of_kind = F.map_from_entries(F.transform(picked, lambda e: F.struct(e["value"], e["_c"])))
        return F.when(F.size(picked) > 0, entries_of_kind).alias(kind)

    entries = F.collect_list(F.struct("kind", "value", "_c"))
    maps = counts.groupBy("product").agg(entries.alias("_all")).select(
        "product", *[kind_map(k) for k in ["sentiments", "features", "attributes"]])
    maps = maps.select("product", *[F.when(F.size(k) > 0, F.col(k)).alias(k)
                                    for k in ["sentiments", "features", "attributes"]])

    rated = reviews.where(F.col("rating").isNotNull() & ~is_blank("review_text"))
    tie = [F.col("received_at"), F.col("review_id")]

    def texts(desc: bool, out: str) -> DataFrame:
        order = [F.col("rating").desc() if desc else F.col("rating").asc()] + tie
        top = top_n_per_group(rated, ["product"], order, n, "_r")
        return top.groupBy("product").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("_r", "review_text"))), lambda s: s["review_text"])
            .alias(out))

    out = stats
    for part in [maps, texts(True, "top_texts"), texts(False, "bottom_texts")]:
        out = out.join(part, "product", "left")
    return out.select("product", "category", "mean_rating", "reviews", "sentiments", "features", "attributes",
                      "top_texts", "bottom_texts")


def insights(reviews: DataFrame) -> DataFrame:
    """One insight row per product: rating, count, shares, top values, strengths, weaknesses, samples."""
    stats = reviews.groupBy("product").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("reviews"),
        (_count_label("positive") / F.count(F.lit(1))).alias("positive_share"),
        (_count_label("negative") / F.count(F.lit(1))).alias("negative_share"),
        F.min(F.when((F.col("sentiment") == "positive") & F.col("review_text").isNotNull(),
                     F.struct("received_at", "review_id", "review_text"))).alias("_fp"),
        F.min(F.when((F.col("sentiment") == "negative") & F.col("review_text").isNotNull(),
                     F.struct("received_at", "review_id", "review_text"))).alias("_fn"))
    parts = [
        top_values(reviews, ["product"], "feature_mentioned", 5, "top_features"),
        top_values(reviews, ["product"], "attribute_mentioned", 5, "top_attributes"),
        top_values(reviews.where(F.col("sentiment") == "positive"), ["product"], "feature_mentioned", 3, "strengths"),
        top_values(reviews.where(F.col("sentiment") == "negative"), ["product"], "feature_mentioned", 3, "weaknesses"),
    ]
    out = stats
    for p in parts:
        out = out.join(p, "product", "left")
    return out.select(
        "product", "mean_rating", "reviews", "positive_share", "negative_share",
        "top_features", "top_attributes", "strengths", "weaknesses",
        F.substring(F.col("_fp.review_text"), 1, 80).alias("first_positive"),
        F.substring(F.col("_fn.review_text"), 1, 80).alias("first_negative"))


def compare(reviews: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compare both products of each pair by mean rating and positive share; a tie goes to b."""
    per = reviews.groupBy("product").agg(
        F.avg("rating").alias("rating"), (_count_label("positive") / F.count(F.lit(1))).alias("positive_share"))
    per = per.join(top_values(reviews, ["product"], "feature_mentioned", 3, "top_three"), "product", "left")
    a = per.select(F.col("product").alias("product_a"), F.col("rating").alias("rating_a"),
                   F.col("positive_share").alias("positive_share_a"), F.col("top_three").alias("top_three_a"))
    b = per.select(F.col("product").alias("product_b"), F.col("rating").alias("rating_b"),
                   F.col("positive_share").alias("positive_share_b"), F.col("top_three").alias("top_three_b"))
    both = pairs.join(a, "product_a", "left").join(b, "product_b", "left")
    known = F.col("rating_a").isNotNull() & F.col("rating_b").isNotNull()
    return both.select(
        "pair_id", "rating_a", "rating_b", "positive_share_a", "positive_share_b", "top_three_a", "top_three_b",
        F.when(known, F.when(F.col("rating_a") > F.col("rating_b"), F.col("product_a"))
               .otherwise(F.col("product_b"))).alias("winner"),
        F.when(known, F.abs(F.col("rating_a") - F.col("rating_b"))).alias("margin"))


def analysis_requests(reviews: DataFrame, requests: DataFrame, top: int = 5) -> DataFrame:
    """For each review request: matches, label shares and the highest-rated review ids.

    Reviews are first reduced to cells of (product or all products, day, rating,
    lower-cased label) holding a count and the cell's first ``top`` review ids;
    requests join cells on their product key. Reviews without a label count too.
    """
    base = reviews.where(F.col("review_date").isNotNull() & F.col("rating").isNotNull()).select(
        "product", "review_date", "rating", F.coalesce(F.lower("sentiment"), F.lit("")).alias("label"), "received_at", "review_id")
    keys = ["review_date", "rating", "label"]

    def cells(df: DataFrame) -> DataFrame:
        counts = df.groupBy("product_key", *keys).agg(F.count(F.lit(1)).alias("n"))
        firsts = top_n_per_group(df, ["product_key", *keys], [F.col("received_at"), F.col("review_id")], top, "_r")
        heads = firsts.groupBy("product_key", *keys).agg(
            F.collect_list(F.struct("received_at", "review_id")).alias("heads"))
        return counts.join(heads, ["product_key", *keys])

    cell = cells(base.withColumnRenamed("product", "product_key")).unionByName(
        cells(base.withColumn("product_key", F.lit("\u0000all")).drop("product")))
    req = _request_keys(requests)
    ok = req.where(~F.col("rejected"))
    hits = cell.join(ok, on=[cell["product_key"] == ok["product_key"],
                             cell["review_date"].between(ok["start_date"], ok["end_date"]),
                             cell["rating"] >= ok["min_rating"],
                             ok["want"].isNull() | (cell["label"] == ok["want"])])
    counts = hits.groupBy("request_id").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col("label") == s, F.col("n")).otherwise(0)).alias(s)
                                 for s in SENTIMENTS])
    heads = hits.select("request_id", "rating", F.explode("heads").alias("h"))
    best = top_n_per_group(heads, ["request_id"],
                           [F.col("rating").desc(), F.col("h.received_at"), F.col("h.review_id")], top, "_r")
    tops = best.groupBy("request_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", F.col("h.review_id").alias("id")))),
                    lambda s: s["id"]).alias("top_reviews"))
    return _answer_rows(req, counts, tops)


def _request_keys(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id", "start_date", "end_date", "min_rating",
        F.when(F.col("product") == "all", F.lit("\u0000all")).otherwise(F.col("product")).alias("product_key"),
        F.when(F.lower("sentiment") == "all", F.lit(None)).otherwise(F.lower("sentiment")).alias("want"),
        (F.col("end_date") < F.col("start_date")).alias("rejected"))


def _answer_rows(req: DataFrame, counts: DataFrame, tops: DataFrame) -> DataFrame:
    ok = req.where(~F.col("rejected"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    answered = (ok.select("request_id").join(counts, "request_id", "left").join(tops, "request_id", "left")
                .select("request_id", n.alias("n"),
                        *[F.when(n > 0, F.col(s) / n).otherwise(F.lit(0.0)).alias(f"{s}_share") for s in SENTIMENTS],
                        F.coalesce(F.col("top_reviews"), F.array().cast("array<string>")).alias("top_reviews")))
    rejected = req.where(F.col("rejected")).select(
        "request_id", F.lit(None).cast("bigint").alias("n"),
        *[F.lit(None).cast("double").alias(f"{s}_share") for s in SENTIMENTS],
        F.lit(None).cast("array<string>").alias("top_reviews"))
    return answered.unionByName(rejected)
