"""Sales feature, forecasting-baseline and profiling jobs.

Series are (store_id, category) ordered by date over current sales rows; window
offsets count rows. The ``*_SQL`` constants restate each result in SQL for
comparison on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import features as feat
from storelens.operators import metrics
from storelens.operators import profiling as prof
from storelens.operators import timeseries as ts
from storelens.operators.cleaning import SALES_MEASURES, clean_sales, min_max_scale
from storelens.plans.inputs import sales_input, table
from storelens.plans.sales_reports import CURRENT_SALES_CTE
from storelens.session import work_path
from storelens.sources.tables import export_json_records, with_json_record

SALES_DATE_PARTS_SQL = CURRENT_SALES_CTE + """
SELECT date, store_id, category, year(date) AS date_year, month(date) AS date_month, day(date) AS date_day,
  CAST(isodow(date) - 1 AS INTEGER) AS date_day_of_week, quarter(date) AS date_quarter,
  isodow(date) >= 6 AS date_is_weekend, day(date) = 1 AS date_is_month_start, date = last_day(date) AS date_is_month_end,
  date = CAST(date_trunc('quarter', date) AS DATE) AS date_is_quarter_start,
  date = CAST(date_trunc('quarter', date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS date_is_quarter_end,
  ['Winter', 'Spring', 'Summer', 'Fall'][quarter(date)] AS date_season
FROM current_sales
"""

HOLIDAY_FLAGS_SQL = """
WITH d AS (SELECT DISTINCT date FROM store_sales WHERE date IS NOT NULL),
h AS (SELECT DISTINCT holiday_date FROM holiday_calendar WHERE country = 'US')
SELECT date, date IN (SELECT holiday_date FROM h) AS is_holiday,
  CAST(date + INTERVAL 1 DAY AS DATE) IN (SELECT holiday_date FROM h) AS is_day_before_holiday,
  CAST(date - INTERVAL 1 DAY AS DATE) IN (SELECT holiday_date FROM h) AS is_day_after_holiday
FROM d
"""

TRAILING_SALES_STATS_SQL = CURRENT_SALES_CTE + """
SELECT date, store_id, category,
  avg(total_sales) OVER w7 AS prev_mean_7, stddev_samp(total_sales) OVER w7 AS prev_std_7,
  avg(total_sales) OVER w14 AS prev_mean_14, stddev_samp(total_sales) OVER w14 AS prev_std_14,
  avg(total_sales) OVER w30 AS prev_mean_30, stddev_samp(total_sales) OVER w30 AS prev_std_30
FROM current_sales
WINDOW w7 AS (PARTITION BY store_id, category ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
  w14 AS (PARTITION BY store_id, category ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
  w30 AS (PARTITION BY store_id, category ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
"""

SPLIT_BY_POSITION_SQL = CURRENT_SALES_CTE + """
, p AS (SELECT date, store_id, category, row_number() OVER (ORDER BY date, store_id, category) - 1 AS pos,
          count(*) OVER () AS n FROM current_sales)
SELECT date, store_id, category,
  CASE WHEN pos < floor(n * 0.7) THEN 'train' WHEN pos < floor(n * 0.8) THEN 'validation' ELSE 'test' END AS split
FROM p
"""

FUTURE_FRAME_SQL = CURRENT_SALES_CTE + """
, l AS (SELECT max(date) AS last FROM current_sales),
s AS (SELECT store_id, category, z.weather, z.promotion, z.dominant_age_group, z.special_event FROM (
        SELECT store_id, category, arg_max({'weather': weather, 'promotion': promotion,
          'dominant_age_group': dominant_age_group, 'special_event': special_event}, date) AS z
        FROM current_sales GROUP BY 1, 2)),
r AS (SELECT s.*, CAST(unnest(generate_series(l.last + INTERVAL 1 DAY, l.last + INTERVAL 7 DAY, INTERVAL 1 DAY)) AS DATE)
        AS date FROM s, l)
SELECT date, store_id, category, weather, promotion, dominant_age_group, special_event,
  CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, month(date) AS month, isodow(date) >= 6 AS is_weekend
FROM r
"""

_TRAILING_MEAN_CTE = CURRENT_SALES_CTE + """
, f AS (SELECT *, avg(total_sales) OVER (PARTITION BY store_id, category ORDER BY date
          ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS forecast FROM current_sales),
k AS (SELECT * FROM f WHERE forecast IS NOT NULL AND total_sales IS NOT NULL)
"""

FORECAST_BOUNDS_SQL = _TRAILING_MEAN_CTE + """
SELECT date, store_id, category, forecast, forecast - 1.96 * (SELECT stddev_pop(forecast) FROM k) AS lower,
  forecast + 1.96 * (SELECT stddev_pop(forecast) FROM k) AS upper,
  forecast * 0.9 AS relative_lower, forecast * 1.1 AS relative_upper
FROM k
"""

FORECAST_REPORT_SQL = _TRAILING_MEAN_CTE + """
, d AS (SELECT date, sum(total_sales) AS actual, sum(forecast) AS forecast FROM k GROUP BY 1)
SELECT date, CAST(NULL AS INTEGER) AS weekday, actual, forecast FROM d
UNION ALL SELECT NULL, CAST(isodow(date) - 1 AS INTEGER), avg(actual), avg(forecast) FROM d GROUP BY 2
"""

FORECAST_ERRORS_BY_PERIOD_SQL = _TRAILING_MEAN_CTE + """
SELECT 'month' AS period, CAST(month(date) AS INTEGER) AS value, count(*) AS n, avg(abs(forecast - total_sales)) AS mae,
  avg((forecast - total_sales) ^ 2) AS mse, sqrt(avg((forecast - total_sales) ^ 2)) AS rmse FROM k GROUP BY 2
UNION ALL
SELECT 'weekday', CAST(isodow(date) - 1 AS INTEGER), count(*), avg(abs(forecast - total_sales)),
  avg((forecast - total_sales) ^ 2), sqrt(avg((forecast - total_sales) ^ 2)) FROM k GROUP BY 2
"""

NAIVE_FORECAST_METRICS_SQL = _TRAILING_MEAN_CTE + """
, e AS (SELECT *, forecast - total_sales AS err,
          abs(total_sales - lag(total_sales) OVER (PARTITION BY store_id, category ORDER BY date)) AS d FROM k),
g AS (SELECT category, count(*) AS n, avg(abs(err)) AS mae, avg(err * err) AS mse, var_pop(total_sales) AS vt,
        avg(CASE WHEN total_sales <> 0 THEN abs(err / total_sales) END) AS mape, avg(err) AS mbe,
        sum(err) AS se, sum(err * err) AS sse, sum(total_sales * total_sales) AS syy, avg(d) AS md
      FROM e GROUP BY ROLLUP (category))
SELECT category, n, mae, sqrt(mse) AS rmse, CASE WHEN vt > 0 THEN 1 - mse / vt END AS r2, mape, mbe,
  CASE WHEN md > 0 THEN mae / md END AS mase, CASE WHEN mae > 0 THEN se / (n * mae) END AS tracking,
  CASE WHEN syy > 0 THEN sqrt(sse / syy) END AS theil_u
FROM g
"""

BUILD_SALES_FEATURES_SQL = CURRENT_SALES_CTE + """
, h AS (SELECT DISTINCT holiday_date FROM holiday_calendar WHERE country = 'US')
SELECT date, store_id, category, total_sales,
  lag(total_sales, 1) OVER w AS total_sales_lag_1, lag(total_sales, 7) OVER w AS total_sales_lag_7,
  lag(total_sales, 14) OVER w AS total_sales_lag_14, lag(total_sales, 28) OVER w AS total_sales_lag_28,
  avg(total_sales) OVER r7 AS total_sales_roll_7_mean, stddev_pop(total_sales) OVER r7 AS total_sales_roll_7_std,
  avg(total_sales) OVER r14 AS total_sales_roll_14_mean, stddev_pop(total_sales) OVER r14 AS total_sales_roll_14_std,
  avg(total_sales) OVER r30 AS total_sales_roll_30_mean, stddev_pop(total_sales) OVER r30 AS total_sales_roll_30_std,
  date IN (SELECT holiday_date FROM h) AS is_holiday,
  CASE WHEN total_sales <> 0 THEN online_sales / total_sales END AS online_sales_pct,
  CAST(weekofyear(date) AS INTEGER) AS week_of_year, sin(month(date) * 2 * pi() / 12) AS month_sin
FROM current_sales
WINDOW w AS (PARTITION BY store_id, category ORDER BY date),
  r7 AS (PARTITION BY store_id, category ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
  r14 AS (PARTITION BY store_id, category ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
  r30 AS (PARTITION BY store_id, category ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

MIN_MAX_SCALE_SALES_SQL = CURRENT_SALES_CTE + """
, m AS (SELECT min(total_sales) a1, max(total_sales) b1, min(online_sales) a2, max(online_sales) b2,
          min(in_store_sales) a3, max(in_store_sales) b3, min(num_customers) a4, max(num_customers) b4
        FROM current_sales)
SELECT date, store_id, category,
  CASE WHEN total_sales IS NULL THEN NULL WHEN b1 = a1 THEN 0.0 ELSE (total_sales - a1) / (b1 - a1) END
    AS total_sales_normalized,
  CASE WHEN online_sales IS NULL THEN NULL WHEN b2 = a2 THEN 0.0 ELSE (online_sales - a2) / (b2 - a2) END
    AS online_sales_normalized,
  CASE WHEN in_store_sales IS NULL THEN NULL WHEN b3 = a3 THEN 0.0 ELSE (in_store_sales - a3) / (b3 - a3) END
    AS in_store_sales_normalized,
  CASE WHEN num_customers IS NULL THEN NULL WHEN b4 = a4 THEN 0.0 ELSE (num_customers - a4) / (b4 - a4) END
    AS num_customers_normalized
FROM current_sales, m
"""

PREPROCESS_SALES_SQL = CURRENT_SALES_CTE + """
, s AS (SELECT median(num_customers) m1, median(total_sales) m2, median(online_sales) m3, median(in_store_sales) m4,
          median(avg_transaction) m5, median(return_rate) m6,
          (SELECT weather FROM current_sales WHERE weather IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) w,
          (SELECT promotion FROM current_sales WHERE promotion IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) p,
          (SELECT dominant_age_group FROM current_sales WHERE dominant_age_group IS NOT NULL GROUP BY 1
           ORDER BY count(*) DESC, 1 LIMIT 1) g
        FROM current_sales)
SELECT date, store_id, category, coalesce(weather, w) AS weather, coalesce(promotion, p) AS promotion,
  coalesce(special_event, false) AS special_event, coalesce(dominant_age_group, g) AS dominant_age_group,
  coalesce(num_customers, m1) AS num_customers, coalesce(total_sales, m2) AS total_sales,
  coalesce(online_sales, m3) AS online_sales, coalesce(in_store_sales, m4) AS in_store_sales,
  coalesce(avg_transaction, m5) AS avg_transaction, coalesce(return_rate, m6) AS return_rate,
  year(date) AS year, month(date) AS month, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
  isodow(date) >= 6 AS is_weekend
FROM current_sales, s
"""

PROFILE_SALES_SQL = """
WITH t AS (SELECT * EXCLUDE (loaded_at),
    CASE WHEN isnan(num_customers) THEN NULL ELSE num_customers END AS n1,
    CASE WHEN isnan(total_sales) THEN NULL ELSE total_sales END AS n2,
    CASE WHEN isnan(online_sales) THEN NULL ELSE online_sales END AS n3,
    CASE WHEN isnan(in_store_sales) THEN NULL ELSE in_store_sales END AS n4,
    CASE WHEN isnan(avg_transaction) THEN NULL ELSE avg_transaction END AS n5,
    CASE WHEN isnan(return_rate) THEN NULL ELSE return_rate END AS n6 FROM store_sales),
l AS (
  SELECT 'date' AS c, CAST(date AS VARCHAR) AS t, NULL::DOUBLE AS v FROM t
  UNION ALL SELECT 'store_id', store_id, NULL FROM t
  UNION ALL SELECT 'category', category, NULL FROM t
  UNION ALL SELECT 'weather', weather, NULL FROM t
  UNION ALL SELECT 'promotion', promotion, NULL FROM t
  UNION ALL SELECT 'special_event', CAST(special_event AS VARCHAR), NULL FROM t
  UNION ALL SELECT 'dominant_age_group', dominant_age_group, NULL FROM t
  UNION ALL SELECT 'num_customers', CAST(n1 AS VARCHAR), n1 FROM t
  UNION ALL SELECT 'total_sales', CAST(n2 AS VARCHAR), n2 FROM t
  UNION ALL SELECT 'online_sales', CAST(n3 AS VARCHAR), n3 FROM t
  UNION ALL SELECT 'in_store_sales', CAST(n4 AS VARCHAR), n4 FROM t
  UNION ALL SELECT 'avg_transaction', CAST(n5 AS VARCHAR), n5 FROM t
  UNION ALL SELECT 'return_rate', CAST(n6 AS VARCHAR), n6 FROM t),
s AS (SELECT c, count(t) AS count, count(*) - count(t) AS nulls, count(DISTINCT t) AS "distinct", avg(v) AS mean,
        stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q75, max(v) AS max FROM l GROUP BY c),
m AS (SELECT c, t AS mode, n AS mode_count FROM (
        SELECT c, t, count(*) AS n, row_number() OVER (PARTITION BY c ORDER BY count(*) DESC, t) AS rn
        FROM l WHERE t IS NOT NULL GROUP BY c, t) WHERE rn = 1)
SELECT s.c AS column_name, count, nulls, "distinct", mean, std, min, q25, median, q75, max, mode, mode_count
FROM s LEFT JOIN m USING (c)
"""

SALES_CORRELATIONS_SQL = CURRENT_SALES_CTE + """
, cols AS (SELECT unnest(['num_customers','total_sales','online_sales','in_store_sales','avg_transaction','return_rate'])
             AS name),
l AS (SELECT row_number() OVER () AS rid, * FROM current_sales),
v AS (SELECT rid, unnest(['num_customers','total_sales','online_sales','in_store_sales','avg_transaction','return_rate'])
        AS name, unnest([num_customers, total_sales, online_sales, in_store_sales, avg_transaction, return_rate]) AS x
      FROM l),
p AS (SELECT a.name AS col_a, b.name AS col_b, regr_count(a.x, b.x) AS n, regr_sxy(a.x, b.x) AS sxy,
        regr_sxx(a.x, b.x) AS sxx, regr_syy(a.x, b.x) AS syy
      FROM v a JOIN v b ON a.rid = b.rid GROUP BY 1, 2)
SELECT col_a, col_b, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS corr FROM p
"""

SALES_HISTOGRAM_SQL = CURRENT_SALES_CTE + """
, d AS (SELECT category, total_sales AS x FROM current_sales WHERE total_sales IS NOT NULL),
r AS (SELECT category, min(x) AS lo, max(x) AS hi FROM d GROUP BY 1),
b AS (SELECT d.category, lo, hi, CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 30)) AS BIGINT) + 1, 30) END
        AS bin FROM d JOIN r USING (category))
SELECT category, CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * ((hi - lo) / 30) AS lower, lo + bin * ((hi - lo) / 30) AS upper,
  count(*) AS count FROM b GROUP BY category, bin, lo, hi
"""

SALES_BOX_STATS_SQL = CURRENT_SALES_CTE + """
, d AS (SELECT category, total_sales AS x FROM current_sales WHERE total_sales IS NOT NULL),
q AS (SELECT category, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM d GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.category, q1, median, q3, min(x) FILTER (WHERE x >= lo) AS whisker_low,
  max(x) FILTER (WHERE x <= hi) AS whisker_high, count(*) FILTER (WHERE x < lo OR x > hi) AS outliers
FROM d JOIN f USING (category) GROUP BY f.category, q1, median, q3
"""


def _current(spark, base):
    return sales_input(spark, base)


def sales_date_parts(spark: SparkSession, base: str) -> DataFrame:
    """Calendar parts, month and quarter edges and season of every current sales row."""
    return feat.date_parts(_current(spark, base))


def holiday_flags(spark: SparkSession, base: str, country: str = "US") -> DataFrame:
    """Holiday, day-before and day-after flags for every distinct sales date."""
    dates = table(spark, base, "store_sales").select("date").where(F.col("date").isNotNull()).distinct()
    return feat.holiday_flags(dates, table(spark, base, "holiday_calendar"), country)


def trailing_sales_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean and sample deviation of the previous 7, 14 and 30 rows of each series."""
    s = _current(spark, base)
    stats = ts.trailing_features(s, "total_sales")
    return s.select("date", "store_id", "category", *[c.alias(n) for n, c in stats.items()])


def split_by_position(spark: SparkSession, base: str, test: float = 0.2, validation: float = 0.1) -> DataFrame:
    """train / validation / test labels by date position."""
    s = _current(spark, base).select("date", "store_id", "category")
    return ts.split_by_position(s, test, validation).select("date", "store_id", "category", "split")


def future_frame(spark: SparkSession, base: str, horizon: int = 7) -> DataFrame:
    """Every series extended by ``horizon`` days after the last sales date."""
    return ts.future_frame(_current(spark, base), horizon)


def forecast_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 7-row mean forecasts with spread-rule and relative bounds."""
    scored = ts.trailing_forecast(_current(spark, base))
    return ts.spread_bounds(scored).select("date", "store_id", "category", "forecast", "lower", "upper",
                                           "relative_lower", "relative_upper")


def forecast_report(spark: SparkSession, base: str) -> DataFrame:
    """Trailing-mean forecasts against actual daily sales, plus weekday means."""
    return ts.forecast_report(ts.trailing_forecast(_current(spark, base)))


def forecast_errors_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Trailing-mean forecast errors by month of year and by weekday."""
    return ts.errors_by_period(ts.trailing_forecast(_current(spark, base)))


def naive_forecast_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Regression and forecast metrics of the trailing 7-row mean, per category and overall."""
    scored = ts.trailing_forecast(_current(spark, base))
    per = metrics.regression(scored, "total_sales", "forecast", by=["category"], order_by="date",
                             series=["store_id", "category"])
    overall = metrics.regression(scored, "total_sales", "forecast", by=None, order_by="date",
                                 series=["store_id", "category"])
    cols = ["category", "n", "mae", "rmse", "r2", "mape", "mbe", "mase", "tracking", "theil_u"]
    return per.select(*cols).unionByName(overall.withColumn("category", F.lit(None).cast("string")).select(*cols))


def build_sales_features(spark: SparkSession, base: str) -> DataFrame:
    """Writes the per-series forecasting feature table and returns it."""
    out = feat.sales_features(_current(spark, base), table(spark, base, "holiday_calendar"))
    path = work_path(spark, "sales_features", base)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def min_max_scale_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales measures scaled to 0-1 by their table-wide range."""
    cols = ["total_sales", "online_sales", "in_store_sales", "num_customers"]
    scaled = min_max_scale(_current(spark, base), cols)
    return scaled.select("date", "store_id", "category", *[f"{c}_normalized" for c in cols])


def preprocess_sales(spark: SparkSession, base: str) -> DataFrame:
    """Cleans and imputes current sales, adds calendar fields and writes the processed table."""
    out = clean_sales(_current(spark, base))
    path = work_path(spark, "processed_sales", base)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_sales_json(spark: SparkSession, base: str, store: str = "store_1") -> DataFrame:
    """Writes one store's current sales as JSON Lines and returns the rows with their JSON."""
    rows = _current(spark, base).where(F.col("store_id") == store).drop("loaded_at")
    path = work_path(spark, "sales_json", base) + f"/{store}"
    export_json_records(rows, path)
    return with_json_record(rows).select("date", "category", "total_sales", "record")


def profile_sales(spark: SparkSession, base: str) -> DataFrame:
    """Counts, nulls, distinct values, moments, quartiles and mode of every sales column."""
    return prof.profile(table(spark, base, "store_sales"))


def approx_sales_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per store: rows, approximate distinct customer counts and approximate sales quantiles."""
    p = prof.approx_profile(table(spark, base, "store_sales"), "store_id", "num_customers", "total_sales")
    return p.select("store_id", "rows", F.col("approx_distinct").alias("approx_distinct_customers_values"),
                    F.col("p50").alias("p50_sales"), F.col("p95").alias("p95_sales"))


def sales_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of every ordered pair of sales measures."""
    return prof.correlations(_current(spark, base), SALES_MEASURES)


def sales_histogram(spark: SparkSession, base: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of daily sales per category."""
    return prof.histogram(_current(spark, base), "total_sales", "category", bins)


def sales_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of daily sales per category."""
    return prof.box_stats(_current(spark, base), "total_sales", "category")
