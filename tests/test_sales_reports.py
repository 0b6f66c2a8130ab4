import os
import pytest

from storelens.plans import sales_reports as sr
from tests.sqlcheck import assert_same

CASES = [
    (sr.sales_kpis, sr.SALES_KPIS_SQL),
    (sr.sales_by_category_store, sr.SALES_BY_CATEGORY_STORE_SQL),
    (sr.mean_sales_by_condition, sr.MEAN_SALES_BY_CONDITION_SQL),
    (sr.sales_by_weekday, sr.SALES_BY_WEEKDAY_SQL),
    (sr.sales_by_month, sr.SALES_BY_MONTH_SQL),
    (sr.channel_mix_by_category, sr.CHANNEL_MIX_BY_CATEGORY_SQL),
    (sr.sales_highlights, sr.SALES_HIGHLIGHTS_SQL),
    (sr.promotion_effect, sr.PROMOTION_EFFECT_SQL),
    (sr.sales_rollup, sr.SALES_ROLLUP_SQL),
    (sr.column_domains, sr.COLUMN_DOMAINS_SQL),
    (sr.store_features, sr.STORE_FEATURES_SQL),
    (sr.sales_analysis_requests, sr.SALES_ANALYSIS_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):


    base = os.path.join(data_root, "odd")
    if not os.path.isdir(base):
        pytest.skip("no odd-row tables")
    assert_same(job(spark, base), sql, base)


@pytest.mark.parametrize("job,sql", [(sr.sales_matrix, sr.SALES_MATRIX_SQL),
                                     (sr.sales_ratio_features, sr.SALES_RATIO_FEATURES_SQL)])
def test_added_jobs_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)
