import os

import pytest

from storelens.plans import sales_features as sf
from tests.sqlcheck import assert_same

CASES = [
    (sf.sales_date_parts, sf.SALES_DATE_PARTS_SQL),
    (sf.holiday_flags, sf.HOLIDAY_FLAGS_SQL),
    (sf.trailing_sales_stats, sf.TRAILING_SALES_STATS_SQL),
    (sf.split_by_position, sf.SPLIT_BY_POSITION_SQL),
    (sf.future_frame, sf.FUTURE_FRAME_SQL),
    (sf.forecast_bounds, sf.FORECAST_BOUNDS_SQL),
    (sf.forecast_report, sf.FORECAST_REPORT_SQL),
    (sf.forecast_errors_by_period, sf.FORECAST_ERRORS_BY_PERIOD_SQL),
    (sf.naive_forecast_metrics, sf.NAIVE_FORECAST_METRICS_SQL),
    (sf.build_sales_features, sf.BUILD_SALES_FEATURES_SQL),
    (sf.min_max_scale_sales, sf.MIN_MAX_SCALE_SALES_SQL),
    (sf.preprocess_sales, sf.PREPROCESS_SALES_SQL),
    (sf.profile_sales, sf.PROFILE_SALES_SQL),
    (sf.sales_correlations, sf.SALES_CORRELATIONS_SQL),
    (sf.sales_histogram, sf.SALES_HISTOGRAM_SQL),
    (sf.sales_box_stats, sf.SALES_BOX_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    base = os.path.join(data_root, "odd")
    assert_same(job(spark, base), sql, base)
