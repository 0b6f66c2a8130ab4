import os

import pytest

from storelens.plans import review_reports as rr
from tests.sqlcheck import assert_same

CASES = [
    (rr.review_kpis, rr.REVIEW_KPIS_SQL),
    (rr.rating_distribution, rr.RATING_DISTRIBUTION_SQL),
    (rr.category_sentiment_mix, rr.CATEGORY_SENTIMENT_MIX_SQL),
    (rr.feature_sentiment, rr.FEATURE_SENTIMENT_SQL),
    (rr.rating_summary, rr.RATING_SUMMARY_SQL),
    (rr.review_trend, rr.REVIEW_TREND_SQL),
    (rr.mention_cooccurrence, rr.MENTION_COOCCURRENCE_SQL),
    (rr.assign_product_ids, rr.ASSIGN_PRODUCT_IDS_SQL),
    (rr.product_catalog, rr.PRODUCT_CATALOG_SQL),
    (rr.newest_reviews_per_product, rr.NEWEST_REVIEWS_PER_PRODUCT_SQL),
    (rr.product_review_activity, rr.PRODUCT_REVIEW_ACTIVITY_SQL),
    (rr.strengths_weaknesses, rr.STRENGTHS_WEAKNESSES_SQL),
    (rr.compare_products, rr.COMPARE_PRODUCTS_SQL),
    (rr.product_insights, rr.PRODUCT_INSIGHTS_SQL),
    (rr.review_analysis_requests, rr.REVIEW_ANALYSIS_REQUESTS_SQL),
    (rr.product_detail, rr.PRODUCT_DETAIL_SQL),
    (rr.product_context, rr.PRODUCT_CONTEXT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    base = os.path.join(data_root, "odd")
    assert_same(job(spark, base), sql, base)


def test_review_requests_cell_path_matches_sql(spark, sf001):
    """The pre-aggregated path used for large request tables gives the same answers."""
    from storelens.operators import reviews as ops
    from storelens.plans.inputs import reviews_input, table
    df = ops.analysis_requests(reviews_input(spark, sf001), table(spark, sf001, "review_requests"))
    assert_same(df, rr.REVIEW_ANALYSIS_REQUESTS_SQL, sf001)
