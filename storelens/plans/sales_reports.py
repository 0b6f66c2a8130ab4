"""Sales reporting jobs: each reads a folder of tables and returns one report.

Every job starts from the current sales rows (canonical category, NaN as null,
the latest load per date, store and category). The ``*_SQL`` constants state the
same reports in plain SQL over the raw tables; the tests run them on DuckDB and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import sales as ops
from storelens.plans.inputs import sales_input, table

# Current sales in SQL: canonical category, NaN as null, each column from the latest load per key
# (among rows loaded at that same moment a non-null value wins, then the smallest).
CURRENT_SALES_CTE = """
WITH _canon AS (
  SELECT date, store_id,
    CASE lower(trim(category)) WHEN 'electronics' THEN 'Electronics' WHEN 'clothing' THEN 'Clothing'
      WHEN 'groceries' THEN 'Groceries' WHEN 'home goods' THEN 'Home Goods' WHEN 'beauty' THEN 'Beauty' END AS category,
    weather, promotion, special_event, dominant_age_group,
    CASE WHEN isnan(num_customers) THEN NULL ELSE num_customers END AS num_customers,
    CASE WHEN isnan(total_sales) THEN NULL ELSE total_sales END AS total_sales,
    CASE WHEN isnan(online_sales) THEN NULL ELSE online_sales END AS online_sales,
    CASE WHEN isnan(in_store_sales) THEN NULL ELSE in_store_sales END AS in_store_sales,
    CASE WHEN isnan(avg_transaction) THEN NULL ELSE avg_transaction END AS avg_transaction,
    CASE WHEN isnan(return_rate) THEN NULL ELSE return_rate END AS return_rate,
    loaded_at
  FROM store_sales
),
current_sales AS (
  SELECT date, store_id, category,
    (list(weather ORDER BY loaded_at DESC, weather ASC NULLS LAST))[1] AS weather,
    (list(promotion ORDER BY loaded_at DESC, promotion ASC NULLS LAST))[1] AS promotion,
    (list(special_event ORDER BY loaded_at DESC, special_event ASC NULLS LAST))[1] AS special_event,
    (list(dominant_age_group ORDER BY loaded_at DESC, dominant_age_group ASC NULLS LAST))[1] AS dominant_age_group,
    (list(num_customers ORDER BY loaded_at DESC, num_customers ASC NULLS LAST))[1] AS num_customers,
    (list(total_sales ORDER BY loaded_at DESC, total_sales ASC NULLS LAST))[1] AS total_sales,
    (list(online_sales ORDER BY loaded_at DESC, online_sales ASC NULLS LAST))[1] AS online_sales,
    (list(in_store_sales ORDER BY loaded_at DESC, in_store_sales ASC NULLS LAST))[1] AS in_store_sales,
    (list(avg_transaction ORDER BY loaded_at DESC, avg_transaction ASC NULLS LAST))[1] AS avg_transaction,
    (list(return_rate ORDER BY loaded_at DESC, return_rate ASC NULLS LAST))[1] AS return_rate,
    max(loaded_at) AS loaded_at
  FROM _canon WHERE category IS NOT NULL GROUP BY date, store_id, category
)
"""

SALES_KPIS_SQL = CURRENT_SALES_CTE + """
SELECT coalesce(sum(total_sales), 0) AS total_sales, coalesce(sum(num_customers), 0) AS total_customers,
  avg(avg_transaction) AS avg_transaction,
  CASE WHEN sum(total_sales) > 0 THEN 100 * coalesce(sum(online_sales), 0) / sum(total_sales) ELSE 0 END AS online_pct
FROM current_sales
"""

SALES_BY_CATEGORY_STORE_SQL = CURRENT_SALES_CTE + """
SELECT category, store_id, coalesce(sum(total_sales), 0) AS total_sales, count(*) AS rows
FROM current_sales GROUP BY 1, 2
"""

MEAN_SALES_BY_CONDITION_SQL = CURRENT_SALES_CTE + """
SELECT 'weather' AS dimension, weather AS value, avg(total_sales) AS mean_sales, count(*) AS rows
FROM current_sales WHERE weather IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'promotion', promotion, avg(total_sales), count(*) FROM current_sales WHERE promotion IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'dominant_age_group', dominant_age_group, avg(total_sales), count(*)
FROM current_sales WHERE dominant_age_group IS NOT NULL GROUP BY 2
"""

SALES_BY_WEEKDAY_SQL = CURRENT_SALES_CTE + """
SELECT ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][isodow(date)] AS weekday,
  CAST(isodow(date) - 1 AS INTEGER) AS weekday_order, sum(total_sales) AS total_sales
FROM current_sales GROUP BY 1, 2
"""

SALES_BY_MONTH_SQL = CURRENT_SALES_CTE + """
, m AS (SELECT date_trunc('month', date)::DATE AS month, category, sum(total_sales) AS total_sales
        FROM current_sales GROUP BY 1, 2)
SELECT a.month, a.category, a.total_sales, a.total_sales - b.total_sales AS change
FROM m a LEFT JOIN m b ON b.category = a.category AND b.month = (a.month - INTERVAL 1 MONTH)::DATE
"""

CHANNEL_MIX_BY_CATEGORY_SQL = CURRENT_SALES_CTE + """
, s AS (SELECT category, coalesce(sum(online_sales), 0) AS o, coalesce(sum(in_store_sales), 0) AS i
        FROM current_sales GROUP BY 1)
SELECT category, 'Online' AS channel, o AS sales, CASE WHEN o + i <> 0 THEN o / (o + i) END AS share FROM s
UNION ALL
SELECT category, 'In-Store', i, CASE WHEN o + i <> 0 THEN i / (o + i) END FROM s
"""

SALES_HIGHLIGHTS_SQL = CURRENT_SALES_CTE + """
, top_row AS (SELECT total_sales AS max_row_sales, date AS max_date, store_id AS max_store_id,
                     category AS max_category
              FROM current_sales WHERE total_sales IS NOT NULL
              ORDER BY total_sales DESC, date, store_id, category LIMIT 1),
chan AS (SELECT CASE WHEN coalesce(sum(online_sales), 0) > 0.5 * sum(total_sales) THEN 'Online'
                     ELSE 'In-Store' END AS leading_channel FROM current_sales),
cat AS (SELECT category, sum(total_sales) AS s, avg(avg_transaction) AS t FROM current_sales GROUP BY 1),
ts AS (SELECT category AS top_category_by_sales FROM cat WHERE s IS NOT NULL ORDER BY s DESC, category LIMIT 1),
tt AS (SELECT category AS top_category_by_transaction FROM cat WHERE t IS NOT NULL ORDER BY t DESC, category LIMIT 1),
tw AS (SELECT weather AS top_weather FROM current_sales WHERE weather IS NOT NULL GROUP BY 1
       HAVING sum(total_sales) IS NOT NULL ORDER BY sum(total_sales) DESC, weather LIMIT 1)
SELECT * FROM top_row, chan, ts, tt, tw
"""

PROMOTION_EFFECT_SQL = CURRENT_SALES_CTE + """
, s AS (SELECT sum(total_sales) FILTER (WHERE promotion = 'Discount') AS treated_sales,
               sum(total_sales) FILTER (WHERE promotion = 'None') AS control_sales FROM current_sales)
SELECT treated_sales, control_sales, treated_sales - control_sales AS difference,
  CASE WHEN treated_sales - control_sales > 0 THEN 'higher' WHEN treated_sales - control_sales < 0 THEN 'lower'
       WHEN treated_sales - control_sales = 0 THEN 'equal' END AS direction
FROM s
"""

SALES_ROLLUP_SQL = CURRENT_SALES_CTE + """
SELECT category, store_id, date_trunc('month', date)::DATE AS month,
  CAST(3 - grouping(category) - grouping(store_id) - grouping(date_trunc('month', date)::DATE) AS INTEGER) AS level,
  sum(total_sales) AS total_sales, count(*) AS rows
FROM current_sales GROUP BY ROLLUP (category, store_id, date_trunc('month', date)::DATE)
"""

COLUMN_DOMAINS_SQL = """
SELECT DISTINCT column_name, value, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value FROM (
  SELECT 'store_id' AS column_name, store_id AS value FROM store_sales
  UNION ALL SELECT 'category', category FROM store_sales
  UNION ALL SELECT 'weather', weather FROM store_sales
  UNION ALL SELECT 'promotion', promotion FROM store_sales
  UNION ALL SELECT 'dominant_age_group', dominant_age_group FROM store_sales) WHERE value IS NOT NULL
UNION ALL
SELECT m, NULL, min(v), max(v) FROM (
  SELECT unnest(['num_customers','total_sales','online_sales','in_store_sales','avg_transaction','return_rate']) AS m,
         unnest([num_customers, total_sales, online_sales, in_store_sales, avg_transaction, return_rate]) AS v
  FROM store_sales) WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY m
"""

STORE_FEATURES_SQL = CURRENT_SALES_CTE + """
SELECT store_id, avg(total_sales) AS total_sales, avg(online_sales) AS online_sales,
  avg(in_store_sales) AS in_store_sales, avg(num_customers) AS num_customers,
  avg(avg_transaction) AS avg_transaction, avg(return_rate) AS return_rate,
  avg(CASE WHEN isodow(date) >= 6 THEN 1.0 ELSE 0.0 END) AS is_weekend,
  avg(CASE WHEN num_customers > 0 AND total_sales IS NOT NULL THEN total_sales / num_customers ELSE 0.0 END)
    AS price_per_customer,
  CASE WHEN avg(in_store_sales) <> 0 THEN avg(online_sales) / avg(in_store_sales) END AS online_to_instore_ratio
FROM current_sales GROUP BY store_id
"""

SALES_ANALYSIS_REQUESTS_SQL = CURRENT_SALES_CTE + """
, req AS (SELECT request_id, start_date, end_date,
            CASE WHEN store_id IS NULL OR store_id = 'all' THEN NULL ELSE store_id END AS s,
            CASE WHEN category IS NULL OR category = 'all' THEN NULL ELSE lower(category) END AS c
          FROM sales_requests),
hits AS (SELECT r.request_id, cs.* FROM req r JOIN current_sales cs
         ON cs.date BETWEEN r.start_date AND r.end_date AND (r.s IS NULL OR cs.store_id = r.s)
            AND (r.c IS NULL OR lower(cs.category) = r.c)
         WHERE r.end_date >= r.start_date)
SELECT request_id, 'total' AS level, NULL AS grp, coalesce(sum(total_sales), 0) AS total_sales,
  coalesce(sum(online_sales), 0) AS online_sales, coalesce(sum(in_store_sales), 0) AS in_store_sales,
  count(*) AS rows
FROM hits GROUP BY request_id
UNION ALL
SELECT request_id, 'category', category, coalesce(sum(total_sales), 0), coalesce(sum(online_sales), 0),
  coalesce(sum(in_store_sales), 0), count(*) FROM hits GROUP BY request_id, category
UNION ALL
SELECT request_id, 'day', strftime(date, '%Y-%m-%d'), coalesce(sum(total_sales), 0),
  coalesce(sum(online_sales), 0), coalesce(sum(in_store_sales), 0), count(*) FROM hits GROUP BY request_id, date
UNION ALL
SELECT request_id, 'total', NULL, 0, 0, 0, 0 FROM req
WHERE end_date >= start_date AND request_id NOT IN (SELECT request_id FROM hits)
UNION ALL
SELECT request_id, 'error', NULL, NULL, NULL, NULL, NULL FROM req WHERE end_date < start_date
"""


def sales_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures: total sales, total customers, mean transaction, online percent."""
    return ops.kpis(sales_input(spark, base))


def sales_by_category_store(spark: SparkSession, base: str) -> DataFrame:
    """Total sales and row count per category and store."""
    return ops.by_category_store(sales_input(spark, base))


def mean_sales_by_condition(spark: SparkSession, base: str) -> DataFrame:
    """Mean daily sales by weather, by promotion and by age group in one long table."""
    return ops.mean_by_condition(sales_input(spark, base))


def sales_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Sales summed by weekday name, years pooled."""
    return ops.by_weekday(sales_input(spark, base))


def sales_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly sales per category with the change from the previous calendar month."""
    return ops.by_month(sales_input(spark, base))


def channel_mix_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Online and in-store sales per category in long form, with shares."""
    return ops.channel_mix(sales_input(spark, base), "category")


def sales_highlights(spark: SparkSession, base: str) -> DataFrame:
    """Largest row, leading channel, top categories and top weather."""
    return ops.highlights(sales_input(spark, base))


def promotion_effect(spark: SparkSession, base: str, treated: str = "Discount",
                     control: str = "None") -> DataFrame:
    """Summed sales under a treated promotion against the no-promotion rows."""
    return ops.promotion_effect(sales_input(spark, base), treated, control)


def sales_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Sales by category, store and month with all subtotals and a grand total."""
    return ops.rollup(sales_input(spark, base))


def column_domains(spark: SparkSession, base: str) -> DataFrame:
    """Values of each raw sales dimension and the range of each measure."""
    return ops.column_domains(table(spark, base, "store_sales"))


def store_features(spark: SparkSession, base: str) -> DataFrame:
    """Per-store average sales profile used for segmentation."""
    return ops.store_features(sales_input(spark, base))


def sales_analysis_requests(spark: SparkSession, base: str) -> DataFrame:
    """Answers every sales analysis request: totals, channel totals, per category and per day."""
    return ops.analysis_requests(sales_input(spark, base), table(spark, base, "sales_requests"))


SALES_MATRIX_SQL = CURRENT_SALES_CTE + """
SELECT date,
  sum(total_sales) FILTER (WHERE category = 'Electronics') AS "Electronics",
  sum(total_sales) FILTER (WHERE category = 'Clothing') AS "Clothing",
  sum(total_sales) FILTER (WHERE category = 'Groceries') AS "Groceries",
  sum(total_sales) FILTER (WHERE category = 'Home Goods') AS "Home Goods",
  sum(total_sales) FILTER (WHERE category = 'Beauty') AS "Beauty"
FROM current_sales GROUP BY date
"""

SALES_RATIO_FEATURES_SQL = CURRENT_SALES_CTE + """
SELECT date, store_id, category,
  CASE WHEN total_sales <> 0 THEN online_sales / total_sales END AS online_sales_pct,
  CASE WHEN total_sales <> 0 THEN in_store_sales / total_sales END AS in_store_sales_pct,
  CASE WHEN num_customers <> 0 THEN total_sales / num_customers END AS sales_per_customer,
  total_sales * return_rate AS return_value, total_sales - total_sales * return_rate AS net_sales,
  coalesce(CASE WHEN num_customers > 0 THEN total_sales / num_customers END, 0.0) AS price_per_customer,
  coalesce(CASE WHEN total_sales > 0 THEN online_sales / total_sales END, 0.0) AS online_ratio,
  isodow(date) >= 6 AND promotion IS NOT NULL AND promotion <> 'None' AS weekend_promotion,
  CASE WHEN promotion IS NULL THEN -1 ELSE CAST(dense_rank() OVER (ORDER BY promotion) - 1 AS INTEGER) END
    AS promotion_encoded
FROM current_sales
"""


def sales_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Daily sales pivoted to one column per canonical category."""
    from storelens.operators.cleaning import SALES_CATEGORIES
    return ops.sales_matrix(sales_input(spark, base), "date", "category", SALES_CATEGORIES)


def sales_ratio_features(spark: SparkSession, base: str) -> DataFrame:
    """Per current sales row: channel shares, per-customer sales, return value, net sales,
    guarded ratios, weekend promotions and the promotion's ordinal code."""
    from storelens.operators.encoding import ordinal_codes, sales_ratios
    rows = ordinal_codes(sales_ratios(sales_input(spark, base)), "promotion")
    return rows.select("date", "store_id", "category", "online_sales_pct", "in_store_sales_pct",
                       "sales_per_customer", "return_value", "net_sales", "price_per_customer", "online_ratio",
                       "weekend_promotion", "promotion_encoded")
