"""Review text jobs: lexicon scoring, aspect mining, summaries, text clean-up and evaluation.

The lexicon scorer counts the distinct positive and negative words found as
substrings of the lower-cased text; the larger side wins (+0.8 or -0.8), a tie is
neutral (0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.text import (ASPECTS, NEGATIVE_WORDS, POSITIVE_WORDS, is_blank, lexicon_label,
                                      lexicon_score, normalize_review_text as normalize_text, word_count)
from storelens.operators import aspects as asp
from storelens.operators import metrics
from storelens.operators import validation
from storelens.operators.cleaning import distinct_values, drop_short_text, product_ids, valid_reviews
from storelens.operators.linking import link_first
from storelens.plans.inputs import materialize, reviews_input, table
from storelens.plans.review_reports import VALID_REVIEWS_CTE
from storelens.session import work_path
from storelens.sources.tables import read_table


def _sql_lexicon(text: str) -> str:
    lowered = f"lower(coalesce({text}, ''))"
    pos = " + ".join(f"(CASE WHEN contains({lowered}, '{w}') THEN 1 ELSE 0 END)" for w in POSITIVE_WORDS)
    neg = " + ".join(f"(CASE WHEN contains({lowered}, '{w}') THEN 1 ELSE 0 END)" for w in NEGATIVE_WORDS)
    return f"(CASE WHEN ({pos}) > ({neg}) THEN 0.8 WHEN ({neg}) > ({pos}) THEN -0.8 ELSE 0.0 END)::DOUBLE"


def _sql_label(score: str) -> str:
    return f"(CASE WHEN {score} > 0 THEN 'positive' WHEN {score} < 0 THEN 'negative' ELSE 'neutral' END)"


LEXICON_SENTIMENT_SQL = f"""
SELECT review_id, received_at, {_sql_lexicon('review_text')} AS score,
  {_sql_label(_sql_lexicon('review_text'))} AS label
FROM product_reviews
"""

_ASPECT_LIST = "[" + ", ".join(f"'{a}'" for a in ASPECTS) + "]"

EXTRACT_ASPECTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM product_reviews),
f AS (SELECT review_id, product, lower(review_text) AS t, unnest({_ASPECT_LIST}) AS aspect FROM d),
s AS (SELECT review_id, product, aspect,
        regexp_replace(list_filter(string_split(t, '.'), lambda x: contains(x, aspect))[1], '^\\s+|\\s+$', '', 'g')
          AS sentence
      FROM f WHERE contains(t, aspect))
SELECT review_id, product, aspect, sentence, {_sql_lexicon('sentence')} AS score FROM s
"""

ASPECT_ROLLUP_SQL = "WITH e AS (" + EXTRACT_ASPECTS_SQL + """)
SELECT product, aspect, count(*) AS mentions, avg(score) AS mean_score,
  CASE WHEN round(avg(score), 9) > 0.1 THEN 'positive' WHEN round(avg(score), 9) < -0.1 THEN 'negative'
       ELSE 'neutral' END AS label,
  CAST(row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, aspect) AS INTEGER) AS rank
FROM e GROUP BY product, aspect
"""

ASPECT_MATRIX_SQL = "WITH r AS (" + ASPECT_ROLLUP_SQL + """),
p AS (SELECT product_a AS product FROM product_pairs UNION SELECT product_b FROM product_pairs),
k AS (SELECT * FROM r WHERE product IN (SELECT product FROM p))
SELECT aspect, product, mean_score FROM k
UNION ALL SELECT aspect, NULL, avg(mean_score) FROM k GROUP BY aspect
"""

LEXICON_CONFUSION_MATRIX_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM product_reviews WHERE sentiment IS NOT NULL),
p AS (SELECT sentiment AS truth, {_sql_label(_sql_lexicon('review_text'))} AS predicted FROM d),
g AS (SELECT t.l AS truth, q.l AS predicted FROM (SELECT unnest(['positive','neutral','negative']) AS l) t,
        (SELECT unnest(['positive','neutral','negative']) AS l) q),
c AS (SELECT g.truth, g.predicted, count(p.truth) AS count FROM g
      LEFT JOIN p ON p.truth = g.truth AND p.predicted = g.predicted GROUP BY 1, 2)
SELECT truth, predicted, count,
  CASE WHEN sum(count) OVER (PARTITION BY truth) = 0 THEN 0.0 ELSE count / sum(count) OVER (PARTITION BY truth) END
    AS share
FROM c
"""

ACCURACY_BY_TEXT_LENGTH_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM product_reviews WHERE sentiment IS NOT NULL),
p AS (SELECT length(review_text) AS n, sentiment = {_sql_label(_sql_lexicon('review_text'))} AS ok FROM d),
b AS (SELECT CASE WHEN n IS NULL OR n <= 0 THEN NULL WHEN n <= 50 THEN '(0,50]' WHEN n <= 100 THEN '(50,100]'
               WHEN n <= 200 THEN '(100,200]' WHEN n <= 500 THEN '(200,500]' ELSE 'above 500' END AS length_bin, ok
      FROM p)
SELECT length_bin, count(*) AS rows, avg(CASE WHEN ok THEN 1.0 ELSE 0.0 END) AS accuracy
FROM b WHERE length_bin IS NOT NULL GROUP BY 1
"""

LEXICON_VS_LABEL_METRICS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM product_reviews WHERE sentiment IS NOT NULL),
p AS (SELECT sentiment AS t, {_sql_label(_sql_lexicon('review_text'))} AS q FROM d),
l AS (SELECT t AS label FROM p UNION SELECT q FROM p),
s AS (SELECT l.label, count(*) FILTER (WHERE p.t = l.label AND p.q = l.label) AS tp,
        count(*) FILTER (WHERE p.t = l.label) AS support, count(*) FILTER (WHERE p.q = l.label) AS pc
      FROM l CROSS JOIN p GROUP BY 1),
m AS (SELECT label, CASE WHEN pc = 0 THEN 0.0 ELSE tp / pc END AS precision,
        CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, support FROM s),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END
        AS f1 FROM m),
n AS (SELECT count(*) AS total, count(*) FILTER (WHERE t = q) AS correct FROM p)
SELECT label, precision, recall, f1, support FROM f
UNION ALL SELECT 'macro', avg(precision), avg(recall), avg(f1), (SELECT total FROM n) FROM f
UNION ALL SELECT 'weighted', sum(precision * support) / (SELECT total FROM n), sum(recall * support) / (SELECT total FROM n),
  sum(f1 * support) / (SELECT total FROM n), (SELECT total FROM n) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, correct / total, total FROM n
"""

RATING_SCORE_ROC_SQL = VALID_REVIEWS_CTE + """
, d AS (SELECT rating, sentiment = 'positive' AS y FROM valid_reviews WHERE rating IS NOT NULL AND sentiment IS NOT NULL),
c AS (SELECT rating, count(*) FILTER (WHERE y) AS pos, count(*) FILTER (WHERE NOT y) AS neg FROM d GROUP BY 1),
k AS (SELECT rating, sum(pos) OVER (ORDER BY rating DESC) AS tp, sum(neg) OVER (ORDER BY rating DESC) AS fp,
        sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM c),
pts AS (SELECT CAST(NULL AS INTEGER) AS threshold, 0.0 AS fpr, 0.0 AS tpr, 0 AS o, 99 AS r
        UNION ALL SELECT rating, CASE WHEN N = 0 THEN 0.0 ELSE fp / N END, CASE WHEN P = 0 THEN 0.0 ELSE tp / P END,
        1, rating FROM k),
a AS (SELECT sum((fpr - pf) * (tpr + pt) / 2) AS auc FROM (
        SELECT fpr, tpr, lag(fpr) OVER (ORDER BY o, r DESC) AS pf, lag(tpr) OVER (ORDER BY o, r DESC) AS pt FROM pts))
SELECT threshold, fpr, tpr, coalesce((SELECT auc FROM a), 0.0) AS auc FROM pts
"""

RATING_SCORE_PR_CURVE_SQL = VALID_REVIEWS_CTE + """
, d AS (SELECT rating, sentiment = 'positive' AS y FROM valid_reviews WHERE rating IS NOT NULL AND sentiment IS NOT NULL),
c AS (SELECT rating, count(*) FILTER (WHERE y) AS pos, count(*) FILTER (WHERE NOT y) AS neg FROM d GROUP BY 1),
k AS (SELECT rating, sum(pos) OVER (ORDER BY rating DESC) AS tp, sum(neg) OVER (ORDER BY rating DESC) AS fp,
        sum(pos) OVER () AS P FROM c),
pts AS (SELECT CAST(NULL AS INTEGER) AS threshold, 1.0 AS precision, 0.0 AS recall, 0 AS o, 99 AS r
        UNION ALL SELECT rating, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END,
        CASE WHEN P = 0 THEN 0.0 ELSE tp / P END, 1, rating FROM k),
a AS (SELECT sum((recall - pr) * (precision + pp) / 2) AS area FROM (
        SELECT precision, recall, lag(recall) OVER (ORDER BY o, r DESC) AS pr,
               lag(precision) OVER (ORDER BY o, r DESC) AS pp FROM pts))
SELECT threshold, precision, recall, coalesce((SELECT area FROM a), 0.0) AS area FROM pts
"""

RANKING_METRICS_SQL = VALID_REVIEWS_CTE + """
, p AS (SELECT category, product, avg(rating) AS truth, count(*) AS pred FROM valid_reviews GROUP BY 1, 2),
r AS (SELECT *, truth > avg(truth) OVER (PARTITION BY category) AS rel,
        row_number() OVER (PARTITION BY category ORDER BY pred DESC, product) AS rp,
        row_number() OVER (PARTITION BY category ORDER BY truth DESC NULLS LAST, product) AS rt FROM p),
a AS (SELECT category, count(*) AS items, count(*) FILTER (WHERE rel AND rp <= 5) AS hit,
        count(*) FILTER (WHERE rel) AS relevant, sum(truth / log2(rp + 1)) AS dcg, sum(truth / log2(rt + 1)) AS idcg
      FROM r GROUP BY 1),
m AS (SELECT category, items, hit / 5.0 AS precision_at_k,
        CASE WHEN relevant = 0 THEN 0.0 ELSE hit / relevant END AS recall_at_k, dcg, idcg FROM a)
SELECT category, items, precision_at_k, recall_at_k,
  CASE WHEN precision_at_k + recall_at_k = 0 THEN 0.0
       ELSE 2 * precision_at_k * recall_at_k / (precision_at_k + recall_at_k) END AS f1_at_k,
  CASE WHEN idcg = 0 THEN NULL ELSE dcg / idcg END AS ndcg
FROM m
"""

DROP_SHORT_REVIEWS_SQL = """
SELECT review_id, received_at, lower(review_text) AS text FROM product_reviews
WHERE review_text IS NOT NULL AND regexp_matches(review_text, '[^\\s]')
  AND len(regexp_extract_all(lower(review_text), '[^\\s]+')) >= 3
"""

DEDUPE_REVIEWS_SQL = """
WITH c AS (SELECT review_id, count(*) AS copies, min(received_at) AS first_received,
             max(received_at) AS last_received FROM product_reviews GROUP BY 1),
d AS (SELECT review_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM product_reviews) GROUP BY 1)
SELECT c.review_id, copies, distinct_rows, first_received, last_received FROM c JOIN d USING (review_id)
WHERE copies > 1
"""

BUILD_REVIEW_FEATURES_SQL = VALID_REVIEWS_CTE + """
SELECT review_id, received_at, CAST(coalesce(length(review_text), 0) AS INTEGER) AS review_length,
  CAST(coalesce(len(regexp_extract_all(review_text, '[^\\s]+')), 0) AS INTEGER) AS word_count,
  feature_mentioned IS NOT NULL AS has_feature_mention, attribute_mentioned IS NOT NULL AS has_attribute_mention,
  CASE WHEN rating IN (1, 2) THEN 'negative' WHEN rating = 3 THEN 'neutral' WHEN rating IN (4, 5) THEN 'positive' END
    AS rating_category
FROM valid_reviews
"""

LINK_PRODUCTS_SQL = """
WITH p AS (SELECT DISTINCT product FROM product_reviews WHERE product IS NOT NULL)
SELECT q.question_id, min(p.product) AS product
FROM questions q LEFT JOIN p ON contains(lower(q.query_text), lower(p.product))
GROUP BY q.question_id
"""

VALIDATE_REVIEW_ROWS_SQL = """
WITH reused AS (SELECT review_id FROM (SELECT DISTINCT * FROM product_reviews) GROUP BY 1 HAVING count(*) > 1),
t AS (SELECT r.*, r.review_id IN (SELECT review_id FROM reused) AS rep FROM product_reviews r)
SELECT * FROM (
  SELECT 'bad_rating' AS rule, count(*) FILTER (WHERE rating IS NULL OR NOT regexp_full_match(trim(rating), '[1-5]'))
    AS rows FROM t
  UNION ALL SELECT 'blank_text', count(*) FILTER (WHERE review_text IS NULL OR NOT regexp_matches(review_text, '[^\\s]'))
    FROM t
  UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    OR try_strptime(date, '%Y-%m-%d') IS NULL) FROM t
  UNION ALL SELECT 'bad_sentiment', count(*) FILTER (WHERE sentiment IS NULL OR sentiment NOT IN ('positive', 'neutral', 'negative'))
    FROM t
  UNION ALL SELECT 'bad_category', count(*) FILTER (WHERE category IS NULL OR category NOT IN
    ('Audio', 'Laptops', 'Smart Home', 'Smartphones', 'Wearables')) FROM t
  UNION ALL SELECT 'repeated_id', count(*) FILTER (WHERE rep) FROM t)
"""

VALIDATE_SALES_ROWS_SQL = """
SELECT * FROM (
  SELECT 'missing_required' AS rule, count(*) FILTER (WHERE date IS NULL OR store_id IS NULL OR category IS NULL) AS rows
  FROM store_sales
  UNION ALL SELECT 'bad_category', count(*) FILTER (WHERE category IS NULL OR category NOT IN
    ('Electronics', 'Clothing', 'Groceries', 'Home Goods', 'Beauty')) FROM store_sales
  UNION ALL SELECT 'bad_weather', count(*) FILTER (WHERE weather NOT IN ('Sunny', 'Cloudy', 'Rainy', 'Snowy', 'Windy'))
    FROM store_sales
  UNION ALL SELECT 'bad_promotion', count(*) FILTER (WHERE promotion NOT IN
    ('None', 'Discount', 'BOGO', 'Clearance', 'Holiday', 'Seasonal', 'Flash Sale')) FROM store_sales
  UNION ALL SELECT 'bad_age_group', count(*) FILTER (WHERE dominant_age_group NOT IN
    ('18-24', '25-34', '35-44', '45-54', '55+')) FROM store_sales
  UNION ALL SELECT 'null_measure', count(*) FILTER (WHERE
    num_customers IS NULL OR isnan(num_customers) OR total_sales IS NULL OR isnan(total_sales)
    OR online_sales IS NULL OR isnan(online_sales) OR in_store_sales IS NULL OR isnan(in_store_sales)
    OR avg_transaction IS NULL OR isnan(avg_transaction) OR return_rate IS NULL OR isnan(return_rate)) FROM store_sales
  UNION ALL SELECT 'negative_sales', count(*) FILTER (WHERE total_sales < 0 OR online_sales < 0 OR in_store_sales < 0)
    FROM store_sales
  UNION ALL SELECT 'channel_mismatch', count(*) FILTER (WHERE abs(online_sales + in_store_sales - total_sales) > 0.01)
    FROM store_sales)
"""


def _lexicon_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw rows with a sentiment label, scored by the lexicon."""
    rows = table(spark, base, "product_reviews").where(F.col("sentiment").isNotNull())
    return distinct_values(rows, F.length("review_text").alias("n_chars"), F.col("sentiment").alias("truth"),
                           lexicon_label("review_text").alias("predicted"))


def lexicon_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Lexicon score and label of every review row."""
    raw = table(spark, base, "product_reviews")
    return raw.select("review_id", "received_at", lexicon_score("review_text").alias("score"),
                      lexicon_label("review_text").alias("label"))


def extract_aspects(spark: SparkSession, base: str) -> DataFrame:
    """Aspect phrases found in each distinct review row, with the scored first sentence."""
    return asp.extract(table(spark, base, "product_reviews").distinct())


def aspect_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per product and aspect: mentions, mean sentence score, label and rank."""
    return asp.rollup(asp.extract(table(spark, base, "product_reviews").distinct()))


def aspect_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Aspect x product mean scores for the products named in product pairs."""
    pairs = table(spark, base, "product_pairs")
    products = pairs.select(F.col("product_a").alias("product")).union(pairs.select("product_b"))
    rolled = asp.rollup(asp.extract(table(spark, base, "product_reviews").distinct()))
    return asp.matrix(rolled, products)


def write_product_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Scores every review with the lexicon and writes one summary row per product."""
    path = work_path(spark, "product_summaries", base)
    reviews = materialize(reviews_input(spark, base).select("review_id", "product", "rating", "review_text"))
    asp.product_summaries(reviews).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def product_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict tier, liked and disliked aspects and a summary sentence per product."""
    reviews = materialize(reviews_input(spark, base).select("review_id", "product", "rating", "review_text"))
    return asp.verdicts(asp.product_summaries(reviews))


def lexicon_vs_label_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and per-class precision, recall and F1 of the lexicon against the labels."""
    return metrics.classification_report(_lexicon_rows(spark, base))


def lexicon_confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Zero-filled confusion counts and row shares, labels against the lexicon."""
    return metrics.confusion(_lexicon_rows(spark, base), ["positive", "neutral", "negative"])


def accuracy_by_text_length(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of the lexicon by review length bin."""
    return metrics.accuracy_by_length(_lexicon_rows(spark, base), "n_chars")


def _rated(spark: SparkSession, base: str) -> DataFrame:
    return (reviews_input(spark, base, "rating", "sentiment").where(F.col("rating").isNotNull() & F.col("sentiment").isNotNull())
            .select("rating", (F.col("sentiment") == "positive").alias("is_positive")))


def rating_score_roc(spark: SparkSession, base: str) -> DataFrame:
    """ROC curve and AUC of the rating as a score of positive sentiment."""
    return metrics.roc_points(_rated(spark, base), "is_positive", "rating")


def rating_score_pr_curve(spark: SparkSession, base: str) -> DataFrame:
    """Precision-recall points and trapezoid area of the rating as a positive score."""
    return metrics.pr_points(_rated(spark, base), "is_positive", "rating")


def ranking_metrics(spark: SparkSession, base: str) -> DataFrame:
    """How well review volume ranks products by mean rating, per review category."""
    per = reviews_input(spark, base, "category", "product", "rating").groupBy("category", "product").agg(
        F.avg("rating").alias("truth"), F.count(F.lit(1)).alias("pred"))
    return metrics.ranking(per, "category", "product", "truth", "pred", k=5)


def normalize_review_text(spark: SparkSession, base: str) -> DataFrame:
    """Normalized text of every review row, ready for modelling."""
    raw = table(spark, base, "product_reviews")
    return raw.select("review_id", "received_at", normalize_text("review_text").alias("clean_text"))


def drop_short_reviews(spark: SparkSession, base: str, min_words: int = 3) -> DataFrame:
    """Review rows whose lower-cased text has at least ``min_words`` words."""
    raw = table(spark, base, "product_reviews")
    return drop_short_text(raw, "review_text", min_words, "text").select("review_id", "received_at", "text")


def build_review_features(spark: SparkSession, base: str) -> DataFrame:
    """Length, word count, mention flags and rating bin of every valid review."""
    v = reviews_input(spark, base)
    return v.select(
        "review_id", "received_at",
        F.coalesce(F.length("review_text"), F.lit(0)).cast("int").alias("review_length"),
        word_count("review_text").alias("word_count"),
        F.col("feature_mentioned").isNotNull().alias("has_feature_mention"),
        F.col("attribute_mentioned").isNotNull().alias("has_attribute_mention"),
        F.when(F.col("rating").isin(1, 2), "negative").when(F.col("rating") == 3, "neutral")
        .when(F.col("rating").isin(4, 5), "positive").alias("rating_category"))


def validate_review_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking each review rule; the tagged rows come from ``validation.tag_reviews``."""
    return validation.count_by_rule(validation.tag_reviews(table(spark, base, "product_reviews")),
                                    validation.REVIEW_RULES)


def validate_sales_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking each sales rule; the tagged rows come from ``validation.tag_sales``."""
    return validation.count_by_rule(validation.tag_sales(table(spark, base, "store_sales")),
                                    validation.SALES_RULES)


def dedupe_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Review ids seen more than once, with copies, distinct versions and arrival span."""
    raw = table(spark, base, "product_reviews")
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("review_id").agg(
        F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
        .where("copies > 1"))


#: Up to so many products, their ids are sent to the reviews; beyond, reviews are sorted by product, which moves their texts again.
SENT_PRODUCTS = 1_000_000


def processed_reviews(raw: DataFrame, min_words: int = 3) -> DataFrame:
    """Valid reviews of at least ``min_words`` words with clean text, the median for missing ratings, and product ids."""
    # Repeats are told by a digest here, so that the texts move only once, with the rows that are kept.
    ratings = valid_reviews(raw, "rating").groupBy("rating").agg(F.count(F.lit(1)).alias("_n"))
    median = ratings.agg(F.percentile("rating", 0.5, F.col("_n")).alias("_median"))
    filled = valid_reviews(raw).crossJoin(F.broadcast(median)).withColumn(
        "rating", F.coalesce(F.col("rating").cast("double"), F.col("_median"))).drop("_median")
    trimmed = F.lower(asp.strip_ws(F.col("review_text")))
    kept = (filled.where(~is_blank("review_text")).withColumn("review_text", trimmed)
            .where(word_count("review_text") >= min_words))
    ids = materialize(product_ids(raw).select("product", "product_id"))
    if ids.count() <= SENT_PRODUCTS:
        ids = F.broadcast(ids)
    return kept.join(ids, "product", "left").select(
        "review_id", "product", "category", "rating", "review_text", "feature_mentioned", "attribute_mentioned",
        "review_date", "sentiment", "received_at", "product_id")


def preprocess_reviews(spark: SparkSession, base: str, min_words: int = 3) -> DataFrame:
    """Cleans reviews, fills missing ratings with the median, adds product ids and writes the table."""
    path = work_path(spark, "processed_reviews", base)
    processed_reviews(read_table(spark, base, "product_reviews"), min_words).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def link_products(spark: SparkSession, base: str) -> DataFrame:
    """The product each question names: the smallest product name found in its text."""
    products = table(spark, base, "product_reviews").select("product")
    return link_first(table(spark, base, "questions"), "question_id", "query_text", products, "product")
