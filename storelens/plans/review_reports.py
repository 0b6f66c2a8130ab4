"""Review reporting jobs over valid reviews.

Valid reviews are the distinct rows of ``product_reviews`` with the rating parsed
(one digit 1-5, else null), the review day parsed (``yyyy-MM-dd``, else null) and
the category in its canonical spelling. The ``*_SQL`` constants state each report
in plain SQL over the raw tables for comparison on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import reviews as ops
from storelens.operators.cleaning import product_ids
from storelens.plans.inputs import materialize, reviews_input, table

# Valid reviews in SQL.
VALID_REVIEWS_CTE = """
WITH valid_reviews AS (
  SELECT review_id, product,
    coalesce(CASE lower(trim(category)) WHEN 'audio' THEN 'Audio' WHEN 'laptops' THEN 'Laptops'
      WHEN 'smart home' THEN 'Smart Home' WHEN 'smartphones' THEN 'Smartphones' WHEN 'wearables' THEN 'Wearables'
      END, trim(category)) AS category,
    CASE WHEN regexp_full_match(trim(rating), '[1-5]') THEN CAST(trim(rating) AS INTEGER) END AS rating,
    review_text, feature_mentioned, attribute_mentioned,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS review_date,
    sentiment, received_at
  FROM (SELECT DISTINCT * FROM product_reviews)
)
"""

REVIEW_KPIS_SQL = VALID_REVIEWS_CTE + """
SELECT count(*) AS reviews, avg(rating) AS mean_rating,
  100.0 * count(*) FILTER (WHERE sentiment = 'positive') / count(*) AS pct_positive,
  (SELECT feature_mentioned FROM valid_reviews WHERE feature_mentioned IS NOT NULL
   GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_feature
FROM valid_reviews
"""

RATING_DISTRIBUTION_SQL = VALID_REVIEWS_CTE + """
, c AS (
  SELECT 'rating' AS column_name, CAST(rating AS VARCHAR) AS value, count(*) AS count
  FROM valid_reviews WHERE rating IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'sentiment', sentiment, count(*) FROM valid_reviews WHERE sentiment IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'feature_mentioned', feature_mentioned, count(*) FROM valid_reviews
    WHERE feature_mentioned IS NOT NULL GROUP BY 2),
r AS (SELECT *, sum(count) OVER (PARTITION BY column_name) AS total,
        row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rn FROM c)
SELECT column_name, value, count, count / total AS share FROM r
WHERE column_name <> 'feature_mentioned' OR rn <= 10
"""

CATEGORY_SENTIMENT_MIX_SQL = VALID_REVIEWS_CTE + """
, cats AS (SELECT DISTINCT category FROM valid_reviews),
labels AS (SELECT unnest(['positive', 'neutral', 'negative']) AS sentiment),
c AS (SELECT category, sentiment, count(*) AS n FROM valid_reviews WHERE sentiment IS NOT NULL GROUP BY 1, 2),
t AS (SELECT category, sum(n) AS total FROM c WHERE sentiment IN ('positive', 'neutral', 'negative') GROUP BY 1)
SELECT cats.category, labels.sentiment, coalesce(c.n, 0) AS count,
  CASE WHEN t.total > 0 THEN coalesce(c.n, 0) / t.total END AS share
FROM cats CROSS JOIN labels
LEFT JOIN c ON c.category = cats.category AND c.sentiment = labels.sentiment
LEFT JOIN t ON t.category = cats.category
"""

FEATURE_SENTIMENT_SQL = VALID_REVIEWS_CTE + """
SELECT feature_mentioned AS feature, count(*) AS total_mentions,
  count(*) FILTER (WHERE sentiment = 'positive') AS positive,
  count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
  count(*) FILTER (WHERE sentiment = 'negative') AS negative,
  count(*) FILTER (WHERE sentiment = 'positive') / count(*) AS positive_pct,
  count(*) FILTER (WHERE sentiment = 'neutral') / count(*) AS neutral_pct,
  count(*) FILTER (WHERE sentiment = 'negative') / count(*) AS negative_pct,
  (count(*) FILTER (WHERE sentiment = 'positive') - count(*) FILTER (WHERE sentiment = 'negative')) / count(*)
    AS sentiment_score
FROM valid_reviews WHERE feature_mentioned IS NOT NULL AND sentiment IS NOT NULL GROUP BY 1
"""

RATING_SUMMARY_SQL = VALID_REVIEWS_CTE + """
SELECT category, avg(rating) AS mean_rating, count(*) AS reviews,
  count(*) FILTER (WHERE sentiment = 'positive') AS positive,
  count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
  count(*) FILTER (WHERE sentiment = 'negative') AS negative,
  count(*) FILTER (WHERE sentiment = 'positive') / count(*) AS positive_ratio,
  CAST(row_number() OVER (ORDER BY avg(rating) DESC NULLS LAST, category) AS INTEGER) AS rank
FROM valid_reviews GROUP BY category
"""

REVIEW_TREND_SQL = VALID_REVIEWS_CTE + """
SELECT CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS reviews, avg(rating) AS mean_rating,
  count(*) FILTER (WHERE sentiment = 'positive') AS positive,
  count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
  count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM valid_reviews WHERE review_date IS NOT NULL GROUP BY 1
"""

MENTION_COOCCURRENCE_SQL = VALID_REVIEWS_CTE + """
, p AS (SELECT feature_mentioned AS feature, attribute_mentioned AS attribute, count(*) AS count
        FROM valid_reviews WHERE feature_mentioned IS NOT NULL AND attribute_mentioned IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, count / sum(count) OVER (PARTITION BY feature) AS share FROM p),
tf AS (SELECT feature FROM p GROUP BY 1 ORDER BY sum(count) DESC, feature LIMIT 10),
ta AS (SELECT attribute FROM p GROUP BY 1 ORDER BY sum(count) DESC, attribute LIMIT 10)
SELECT feature, attribute, count, share FROM s
WHERE feature IN (SELECT feature FROM tf) AND attribute IN (SELECT attribute FROM ta)
"""

ASSIGN_PRODUCT_IDS_SQL = """
WITH f AS (SELECT product, min(received_at) AS first_received FROM product_reviews GROUP BY 1),
c AS (SELECT p.product, min(trim(p.category)) AS first_category FROM product_reviews p
      JOIN f ON f.product = p.product AND f.first_received = p.received_at GROUP BY 1)
SELECT f.product, 'P' || lpad(CAST(row_number() OVER (ORDER BY f.first_received, f.product) AS VARCHAR), 3, '0')
  AS product_id, c.first_category, f.first_received
FROM f JOIN c ON c.product = f.product
"""

PRODUCT_CATALOG_SQL = VALID_REVIEWS_CTE + """
, ids AS (""" + ASSIGN_PRODUCT_IDS_SQL.strip().replace("WITH f AS", "WITH f0 AS").replace(
    "FROM f JOIN c", "FROM f0 f JOIN c").replace("JOIN f ON", "JOIN f0 f ON") + """),
firsts AS (SELECT product, arg_min(category, (received_at, category)) AS category FROM valid_reviews GROUP BY 1)
SELECT v.product, ids.product_id, firsts.category, round(avg(rating), 2) AS average_rating,
  count(*) AS review_count,
  count(*) FILTER (WHERE sentiment = 'positive') / count(*) AS positive_share,
  count(*) FILTER (WHERE sentiment = 'neutral') / count(*) AS neutral_share,
  count(*) FILTER (WHERE sentiment = 'negative') / count(*) AS negative_share
FROM valid_reviews v LEFT JOIN ids ON ids.product = v.product JOIN firsts ON firsts.product = v.product
GROUP BY v.product, ids.product_id, firsts.category
"""

NEWEST_REVIEWS_PER_PRODUCT_SQL = VALID_REVIEWS_CTE + """
SELECT product, CAST(rn AS INTEGER) AS rank, review_id, review_date AS review_day FROM (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY review_date DESC, received_at DESC, review_id DESC,
                                review_text DESC NULLS LAST) AS rn
  FROM valid_reviews WHERE review_date IS NOT NULL) WHERE rn <= 10
"""

PRODUCT_REVIEW_ACTIVITY_SQL = VALID_REVIEWS_CTE + """
, m AS (SELECT product, CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS reviews,
          avg(rating) AS mean_rating FROM valid_reviews WHERE review_date IS NOT NULL GROUP BY 1, 2)
SELECT product, month, reviews, mean_rating,
  sum(reviews) OVER (PARTITION BY product ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS cumulative_reviews,
  CAST(dense_rank() OVER (PARTITION BY month ORDER BY reviews DESC) AS INTEGER) AS rank
FROM m
"""

STRENGTHS_WEAKNESSES_SQL = VALID_REVIEWS_CTE + """
, best AS (SELECT product FROM valid_reviews GROUP BY 1 ORDER BY avg(rating) DESC NULLS LAST, product LIMIT 5),
v AS (SELECT product, sentiment AS side, 'feature' AS kind, feature_mentioned AS value FROM valid_reviews
      UNION ALL SELECT product, sentiment, 'attribute', attribute_mentioned FROM valid_reviews),
c AS (SELECT product, side, kind, value, count(*) AS count FROM v
      WHERE product IN (SELECT product FROM best) AND side IN ('positive', 'negative') AND value IS NOT NULL
      GROUP BY 1, 2, 3, 4)
SELECT product, side, kind, CAST(rn AS INTEGER) AS rank, value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY product, side, kind ORDER BY count DESC, value) AS rn FROM c)
WHERE rn <= 3
"""

COMPARE_PRODUCTS_SQL = VALID_REVIEWS_CTE + """
, per AS (SELECT product, avg(rating) AS rating,
            count(*) FILTER (WHERE sentiment = 'positive') / count(*) AS positive_share
          FROM valid_reviews GROUP BY 1),
fc AS (SELECT product, feature_mentioned AS f, count(*) AS n FROM valid_reviews
       WHERE feature_mentioned IS NOT NULL GROUP BY 1, 2),
top3 AS (SELECT product, list(f ORDER BY n DESC, f) AS top_three FROM (
           SELECT *, row_number() OVER (PARTITION BY product ORDER BY n DESC, f) AS rn FROM fc) WHERE rn <= 3
         GROUP BY 1)
SELECT p.pair_id, a.rating AS rating_a, b.rating AS rating_b, a.positive_share AS positive_share_a,
  b.positive_share AS positive_share_b, ta.top_three AS top_three_a, tb.top_three AS top_three_b,
  CASE WHEN a.rating IS NULL OR b.rating IS NULL THEN NULL WHEN a.rating > b.rating THEN p.product_a
       ELSE p.product_b END AS winner,
  CASE WHEN a.rating IS NULL OR b.rating IS NULL THEN NULL ELSE abs(a.rating - b.rating) END AS margin
FROM product_pairs p LEFT JOIN per a ON a.product = p.product_a LEFT JOIN per b ON b.product = p.product_b
LEFT JOIN top3 ta ON ta.product = p.product_a LEFT JOIN top3 tb ON tb.product = p.product_b
"""

PRODUCT_INSIGHTS_SQL = VALID_REVIEWS_CTE + """
, fc AS (SELECT product, 'f' AS k, feature_mentioned AS v, count(*) AS n FROM valid_reviews
         WHERE feature_mentioned IS NOT NULL GROUP BY 1, 3
         UNION ALL SELECT product, 'a', attribute_mentioned, count(*) FROM valid_reviews
         WHERE attribute_mentioned IS NOT NULL GROUP BY 1, 3
         UNION ALL SELECT product, 's', feature_mentioned, count(*) FROM valid_reviews
         WHERE feature_mentioned IS NOT NULL AND sentiment = 'positive' GROUP BY 1, 3
         UNION ALL SELECT product, 'w', feature_mentioned, count(*) FROM valid_reviews
         WHERE feature_mentioned IS NOT NULL AND sentiment = 'negative' GROUP BY 1, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY product, k ORDER BY n DESC, v) AS rn FROM fc),
l AS (SELECT product, k, list(v ORDER BY rn) AS vals FROM r
      WHERE rn <= CASE WHEN k IN ('f', 'a') THEN 5 ELSE 3 END GROUP BY 1, 2),
s AS (SELECT product, avg(rating) AS mean_rating, count(*) AS reviews,
        count(*) FILTER (WHERE sentiment = 'positive') / count(*) AS positive_share,
        count(*) FILTER (WHERE sentiment = 'negative') / count(*) AS negative_share,
        arg_min(review_text, (received_at, review_id)) FILTER (WHERE sentiment = 'positive' AND review_text IS NOT NULL) AS fp,
        arg_min(review_text, (received_at, review_id)) FILTER (WHERE sentiment = 'negative' AND review_text IS NOT NULL) AS fn
      FROM valid_reviews GROUP BY 1)
SELECT s.product, mean_rating, reviews, positive_share, negative_share,
  (SELECT vals FROM l WHERE l.product = s.product AND k = 'f') AS top_features,
  (SELECT vals FROM l WHERE l.product = s.product AND k = 'a') AS top_attributes,
  (SELECT vals FROM l WHERE l.product = s.product AND k = 's') AS strengths,
  (SELECT vals FROM l WHERE l.product = s.product AND k = 'w') AS weaknesses,
  substring(fp, 1, 80) AS first_positive, substring(fn, 1, 80) AS first_negative
FROM s
"""

REVIEW_ANALYSIS_REQUESTS_SQL = VALID_REVIEWS_CTE + """
, m AS (SELECT r.request_id, v.* FROM review_requests r JOIN valid_reviews v
        ON v.review_date BETWEEN r.start_date AND r.end_date AND v.rating >= r.min_rating
        AND (r.product = 'all' OR v.product = r.product)
        AND (lower(r.sentiment) = 'all' OR lower(v.sentiment) = lower(r.sentiment))
        WHERE r.end_date >= r.start_date),
agg AS (SELECT request_id, count(*) AS n,
          count(*) FILTER (WHERE lower(sentiment) = 'positive') AS p,
          count(*) FILTER (WHERE lower(sentiment) = 'neutral') AS u,
          count(*) FILTER (WHERE lower(sentiment) = 'negative') AS g FROM m GROUP BY 1),
top AS (SELECT request_id, list(review_id ORDER BY rn) AS top_reviews FROM (
          SELECT request_id, review_id, row_number() OVER (PARTITION BY request_id
                 ORDER BY rating DESC, received_at, review_id) AS rn FROM m) WHERE rn <= 5 GROUP BY 1)
SELECT r.request_id,
  CASE WHEN r.end_date < r.start_date THEN NULL ELSE coalesce(agg.n, 0) END AS n,
  CASE WHEN r.end_date < r.start_date THEN NULL WHEN coalesce(agg.n, 0) = 0 THEN 0.0 ELSE agg.p / agg.n END
    AS positive_share,
  CASE WHEN r.end_date < r.start_date THEN NULL WHEN coalesce(agg.n, 0) = 0 THEN 0.0 ELSE agg.u / agg.n END
    AS neutral_share,
  CASE WHEN r.end_date < r.start_date THEN NULL WHEN coalesce(agg.n, 0) = 0 THEN 0.0 ELSE agg.g / agg.n END
    AS negative_share,
  CASE WHEN r.end_date < r.start_date THEN NULL ELSE coalesce(top.top_reviews, []) END AS top_reviews
FROM review_requests r LEFT JOIN agg ON agg.request_id = r.request_id LEFT JOIN top ON top.request_id = r.request_id
"""

PRODUCT_DETAIL_SQL = VALID_REVIEWS_CTE + """
SELECT product, arg_min(category, (received_at, category)) AS category, avg(rating) AS average_rating,
  list({'review_id': review_id, 'review_text': review_text, 'rating': rating}
       ORDER BY received_at, review_id, review_text NULLS FIRST, rating NULLS FIRST) AS reviews
FROM valid_reviews GROUP BY product
"""

PRODUCT_CONTEXT_SQL = VALID_REVIEWS_CTE + """
, s AS (SELECT product, arg_min(category, (received_at, category)) AS category, avg(rating) AS mean_rating,
          count(*) AS reviews FROM valid_reviews GROUP BY 1),
ms AS (SELECT product, map(list(sentiment), list(n)) AS sentiments FROM (
         SELECT product, sentiment, count(*) AS n FROM valid_reviews WHERE sentiment IS NOT NULL GROUP BY 1, 2)
       GROUP BY 1),
mf AS (SELECT product, map(list(feature_mentioned), list(n)) AS features FROM (
         SELECT product, feature_mentioned, count(*) AS n FROM valid_reviews
         WHERE feature_mentioned IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
ma AS (SELECT product, map(list(attribute_mentioned), list(n)) AS attributes FROM (
         SELECT product, attribute_mentioned, count(*) AS n FROM valid_reviews
         WHERE attribute_mentioned IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
rated AS (SELECT * FROM valid_reviews WHERE rating IS NOT NULL AND regexp_matches(review_text, '[^\\s]')),
tt AS (SELECT product, list(review_text ORDER BY rn) AS top_texts FROM (
         SELECT product, review_text, row_number() OVER (PARTITION BY product
                ORDER BY rating DESC, received_at, review_id) AS rn FROM rated) WHERE rn <= 3 GROUP BY 1),
bt AS (SELECT product, list(review_text ORDER BY rn) AS bottom_texts FROM (
         SELECT product, review_text, row_number() OVER (PARTITION BY product
                ORDER BY rating ASC, received_at, review_id) AS rn FROM rated) WHERE rn <= 3 GROUP BY 1)
SELECT s.product, s.category, s.mean_rating, s.reviews, ms.sentiments, mf.features, ma.attributes,
  tt.top_texts, bt.bottom_texts
FROM s LEFT JOIN ms USING (product) LEFT JOIN mf USING (product) LEFT JOIN ma USING (product)
LEFT JOIN tt USING (product) LEFT JOIN bt USING (product)
"""


def review_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Review count, mean rating, percent positive and the most mentioned feature."""
    return ops.kpis(reviews_input(spark, base, "rating", "sentiment", "feature_mentioned"))


def rating_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of reviews per rating, per sentiment and per top-10 feature."""
    return ops.value_counts(reviews_input(spark, base, "rating", "sentiment", "feature_mentioned"))


def category_sentiment_mix(spark: SparkSession, base: str) -> DataFrame:
    """Review category x sentiment counts (zero-filled) and row shares."""
    return ops.sentiment_mix(reviews_input(spark, base, "category", "sentiment").where("sentiment IS NOT NULL"), "category")


def feature_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Per mentioned feature: mentions, label counts and shares, net sentiment."""
    return ops.mention_sentiment(reviews_input(spark, base, "feature_mentioned", "sentiment"))


def rating_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per review category: mean rating, count, label counts, positive ratio, rank."""
    return ops.rating_summary(reviews_input(spark, base, "category", "rating", "sentiment"), "category")


def review_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly review count, mean rating and count per sentiment."""
    return ops.trend(reviews_input(spark, base, "review_date", "rating", "sentiment"))


def mention_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Feature x attribute co-mention counts and shares, cut to the top 10 of each."""
    return ops.mention_cooccurrence(reviews_input(spark, base, "feature_mentioned", "attribute_mentioned"))


def assign_product_ids(spark: SparkSession, base: str) -> DataFrame:
    """Stable product ids P001, P002, ... by first appearance."""
    return product_ids(table(spark, base, "product_reviews"))


def product_catalog(spark: SparkSession, base: str, category: str | None = None,
                    min_rating: int | None = None) -> DataFrame:
    """Product list with id, category, mean rating, count and sentiment shares."""
    raw = table(spark, base, "product_reviews")
    return ops.catalog(reviews_input(spark, base), product_ids(raw), category, min_rating)


def product_detail(spark: SparkSession, base: str) -> DataFrame:
    """Each product with its category, mean rating and full nested review list."""
    return ops.detail(reviews_input(spark, base))


def newest_reviews_per_product(spark: SparkSession, base: str) -> DataFrame:
    """The ten newest reviews of every product."""
    return ops.newest_per_product(reviews_input(spark, base))


def product_review_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per product and month: reviews, mean rating, running total and rank among products."""
    return ops.activity(reviews_input(spark, base, "product", "review_date", "rating"))


def strengths_weaknesses(spark: SparkSession, base: str) -> DataFrame:
    """For the five best-rated products, the commonest features and attributes by side."""
    return ops.strengths_weaknesses(reviews_input(spark, base, "product", "rating", "sentiment", "feature_mentioned", "attribute_mentioned"))


def compare_products(spark: SparkSession, base: str) -> DataFrame:
    """Compares the products of every pair by rating and positive share."""
    return ops.compare(reviews_input(spark, base, "product", "rating", "sentiment", "feature_mentioned"), table(spark, base, "product_pairs"))


def product_insights(spark: SparkSession, base: str) -> DataFrame:
    """One insight row per product."""
    cols = ["product", "rating", "sentiment", "feature_mentioned", "attribute_mentioned", "received_at",
            "review_id", "review_text"]
    return ops.insights(materialize(reviews_input(spark, base).select(*cols)))


def product_context(spark: SparkSession, base: str) -> DataFrame:
    """Per product retrieval context with count maps and best and worst texts."""
    cols = ["product", "category", "rating", "sentiment", "feature_mentioned", "attribute_mentioned",
            "received_at", "review_id", "review_text"]
    return ops.context(materialize(reviews_input(spark, base).select(*cols)))


def review_analysis_requests(spark: SparkSession, base: str) -> DataFrame:
    """Answers every review analysis request: matches, label shares, top-rated ids."""
    cols = ["product", "review_date", "rating", "sentiment", "received_at", "review_id"]
    return ops.analysis_requests(materialize(reviews_input(spark, base, *cols)),
                                 table(spark, base, "review_requests"))
