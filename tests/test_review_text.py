import os

import pytest

from storelens.plans import review_text as rt
from storelens.sources.tables import read_table
from tests.sqlcheck import assert_same

CASES = [
    (rt.lexicon_sentiment, rt.LEXICON_SENTIMENT_SQL),
    (rt.extract_aspects, rt.EXTRACT_ASPECTS_SQL),
    (rt.aspect_rollup, rt.ASPECT_ROLLUP_SQL),
    (rt.aspect_matrix, rt.ASPECT_MATRIX_SQL),
    (rt.lexicon_confusion_matrix, rt.LEXICON_CONFUSION_MATRIX_SQL),
    (rt.accuracy_by_text_length, rt.ACCURACY_BY_TEXT_LENGTH_SQL),
    (rt.lexicon_vs_label_metrics, rt.LEXICON_VS_LABEL_METRICS_SQL),
    (rt.rating_score_roc, rt.RATING_SCORE_ROC_SQL),
    (rt.rating_score_pr_curve, rt.RATING_SCORE_PR_CURVE_SQL),
    (rt.ranking_metrics, rt.RANKING_METRICS_SQL),
    (rt.drop_short_reviews, rt.DROP_SHORT_REVIEWS_SQL),
    (rt.dedupe_reviews, rt.DEDUPE_REVIEWS_SQL),
    (rt.build_review_features, rt.BUILD_REVIEW_FEATURES_SQL),
    (rt.link_products, rt.LINK_PRODUCTS_SQL),
    (rt.validate_review_rows, rt.VALIDATE_REVIEW_ROWS_SQL),
    (rt.validate_sales_rows, rt.VALIDATE_SALES_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    base = os.path.join(data_root, "odd")
    assert_same(job(spark, base), sql, base)


def test_processed_reviews_move_their_texts_once(spark, data_root, monkeypatch):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "product_reviews")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sent = rt.processed_reviews(raw)
        assert "SortMergeJoin" not in sent._jdf.queryExecution().executedPlan().toString()
        rows = sorted(map(repr, sent.collect()))
        monkeypatch.setattr(rt, "SENT_PRODUCTS", 0)
        assert rows == sorted(map(repr, rt.processed_reviews(raw).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
