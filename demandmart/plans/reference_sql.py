"""Reference SQL (DuckDB dialect) stating what the jobs return, over the landed tables
registered as views under their own names.  The tests run each statement next to its
Spark job and compare the results; nothing in the library executes them.

Shared pieces are common table expressions: current records, staging, the fact and the
default analysis slice.  Spark sorts NULL first in ascending order, so every ascending
window order here says NULLS FIRST.
"""

# Current records: per record key the latest load, then the greatest cell value.
CURRENT_CTE = r"""
current_records AS (
  SELECT cell_value, error_data, time_slot_id, seasonally_adj, category_code, data_type_code, geo_level, _loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY geo_level, category_code, data_type_code, seasonally_adj, time_slot_id
          ORDER BY _loaded_at DESC, cell_value DESC NULLS LAST, error_data DESC NULLS LAST) AS rn
        FROM raw_series)
  WHERE rn = 1)"""

# Staging of a raw relation: drop suppressed cells and unusable periods, parse the measure.
MEASURE_SQL = r"""CASE WHEN cell_value = 'Z' THEN 0.0
       WHEN regexp_full_match(cell_value, '[ \t\n\r\f\v]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\v]*')
       THEN TRY_CAST(regexp_extract(cell_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?', 0) AS DOUBLE)
  END"""


def _staged(source: str, name: str) -> str:
    return rf"""
{name} AS (
  SELECT time_slot_id AS period, geo_level, category_code, data_type_code, seasonally_adj, error_data,
         {MEASURE_SQL} AS sales_millions, _loaded_at, cell_value
  FROM {source}
  WHERE cell_value IS NOT NULL AND cell_value NOT IN ('(NA)', '(S)', '(D)', '(X)')
    AND time_slot_id IS NOT NULL AND time_slot_id <> '0')"""


STAGED_RAW_CTE = _staged("raw_series", "staged_raw")
STAGED_CTE = _staged("current_records", "staged")

# The fact over current staged rows; growth by row position within each series.
FACT_CTE = r"""
fact AS (
  SELECT period, geo_level AS region_code, category_code, data_type_code, seasonally_adj, sales_millions,
         CASE WHEN b1 > 0 AND sales_millions IS NOT NULL THEN (sales_millions - b1) / b1 END AS month_over_month_pct,
         CASE WHEN b12 > 0 AND sales_millions IS NOT NULL THEN (sales_millions - b12) / b12 END AS year_over_year_pct
  FROM (SELECT *, lag(sales_millions, 1) OVER w AS b1, lag(sales_millions, 12) OVER w AS b12 FROM staged
        WINDOW w AS (PARTITION BY geo_level, category_code, data_type_code, seasonally_adj
                     ORDER BY period, _loaded_at, sales_millions NULLS FIRST)))"""

MART = "WITH " + CURRENT_CTE + "," + STAGED_CTE + "," + FACT_CTE

CATEGORY_NAME_SQL = r"""CASE category_code
    WHEN '441' THEN 'Motor Vehicle and Parts Dealers' WHEN '442' THEN 'Furniture and Home Furnishings Stores'
    WHEN '443' THEN 'Electronics and Appliance Stores' WHEN '444' THEN 'Building Material and Garden Equipment'
    WHEN '445' THEN 'Food and Beverage Stores' WHEN '446' THEN 'Health and Personal Care Stores'
    WHEN '447' THEN 'Gasoline Stations' WHEN '448' THEN 'Clothing and Clothing Accessories Stores'
    WHEN '4481' THEN 'Clothing Stores' WHEN '4482' THEN 'Shoe Stores'
    WHEN '4483' THEN 'Jewelry, Luggage, and Leather Goods Stores'
    WHEN '451' THEN 'Sporting Goods, Hobby, Book, and Music Stores' WHEN '452' THEN 'General Merchandise Stores'
    WHEN '4521' THEN 'Department Stores' WHEN '4529' THEN 'Other General Merchandise Stores'
    WHEN '453' THEN 'Miscellaneous Store Retailers' WHEN '454' THEN 'Nonstore Retailers'
    WHEN '44X72' THEN 'Retail Trade and Food Services' WHEN '44' THEN 'Retail Trade'
    WHEN '722' THEN 'Food Services and Drinking Places' ELSE category_code END"""

YEAR_SQL = "TRY_CAST(left(period, 4) AS INTEGER)"
MONTH_SQL = "TRY_CAST(right(period, 2) AS INTEGER)"
SEASON_SQL = """CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
         WHEN month IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END"""
MONTH_NAME_SQL = """CASE month WHEN 1 THEN 'Jan' WHEN 2 THEN 'Feb' WHEN 3 THEN 'Mar' WHEN 4 THEN 'Apr' WHEN 5 THEN 'May'
         WHEN 6 THEN 'Jun' WHEN 7 THEN 'Jul' WHEN 8 THEN 'Aug' WHEN 9 THEN 'Sep' WHEN 10 THEN 'Oct'
         WHEN 11 THEN 'Nov' WHEN 12 THEN 'Dec' END"""
ACTION_SQL = """CASE WHEN month IN (1, 2) THEN 'Markdown Window' WHEN month IN (8, 9, 10) THEN 'Build Inventory'
         WHEN month IN (11, 12) THEN 'Peak Season' ELSE 'Normal' END"""

# Fact rows with calendar attributes and category names.
CALENDAR_CTE = rf"""
fact_cal AS (
  SELECT f.*, {YEAR_SQL} AS year, {MONTH_SQL} AS month, {CATEGORY_NAME_SQL} AS category_name FROM fact f)"""

SLICE_CTE = r"""
slice AS (
  SELECT * FROM fact_cal
  WHERE category_code IN ('448', '4481') AND data_type_code = 'SM' AND seasonally_adj = 'no'
    AND year BETWEEN 2019 AND 2024)"""

SLICE = MART + "," + CALENDAR_CTE + "," + SLICE_CTE

STAGE_SERIES = "WITH " + STAGED_RAW_CTE + """
SELECT period, geo_level, category_code, data_type_code, seasonally_adj, error_data, sales_millions, _loaded_at
FROM staged_raw"""

CURRENT_SERIES_SNAPSHOT = "WITH " + CURRENT_CTE + " SELECT * FROM current_records"

SERIES_AS_OF = "WITH " + CURRENT_CTE.replace(
    "FROM raw_series)", "FROM raw_series WHERE _loaded_at <= TIMESTAMP '2024-01-31 23:59:59')") + \
    " SELECT * FROM current_records"

RAW_PROFILE = """
SELECT count(*) AS row_count, min(time_slot_id) AS first_period, max(time_slot_id) AS last_period,
       count(DISTINCT category_code) AS categories
FROM raw_series"""

MEASURE_TYPE_COUNTS = "SELECT data_type_code, count(*) AS n FROM raw_series GROUP BY data_type_code"

TABLE_ROW_COUNTS = """
SELECT 'raw_series' AS table_name, count(*) AS row_count FROM raw_series
UNION ALL SELECT 'api_payloads', count(*) FROM api_payloads
UNION ALL SELECT 'scrape_targets', count(*) FROM scrape_targets
UNION ALL SELECT 'scrape_results', count(*) FROM scrape_results
UNION ALL SELECT 'raw_pages', count(*) FROM raw_pages
UNION ALL SELECT 'filter_requests', count(*) FROM filter_requests
UNION ALL SELECT 'page_labels', count(*) FROM page_labels"""

NULL_MEASURE_ROWS = "WITH " + STAGED_RAW_CTE + """
SELECT period, geo_level, category_code, data_type_code, seasonally_adj, cell_value, _loaded_at
FROM staged_raw WHERE sales_millions IS NULL"""

DUPLICATE_SERIES_RECORDS = "WITH " + STAGED_RAW_CTE + """
SELECT period, geo_level, category_code, data_type_code, seasonally_adj, count(*) AS n,
       count(DISTINCT sales_millions) AS distinct_values
FROM staged_raw GROUP BY ALL HAVING count(*) > 1"""

REVISION_REPORT = "WITH " + STAGED_RAW_CTE + """,
per_load AS (
  SELECT period, geo_level, category_code, data_type_code, seasonally_adj, _loaded_at,
         max(sales_millions) AS v, min(sales_millions) AS lo,
         bool_or(sales_millions IS NULL) AS has_null, bool_or(sales_millions IS NOT NULL) AS has_value
  FROM staged_raw GROUP BY ALL),
per_key AS (
  SELECT period, geo_level, category_code, data_type_code, seasonally_adj, count(*) AS loads,
         arg_min_null(v, _loaded_at) AS first_value, arg_max_null(v, _loaded_at) AS latest_value,
         max(v) AS hi, min(lo) AS lo, bool_or(has_null) AS has_null, bool_or(has_value) AS has_value
  FROM per_load GROUP BY ALL)
SELECT period, geo_level, category_code, data_type_code, seasonally_adj, loads, first_value, latest_value,
       CASE WHEN first_value > 0 AND latest_value IS NOT NULL THEN (latest_value - first_value) / first_value END
         AS revision_pct
FROM per_key WHERE loads >= 2 AND (hi <> lo OR (has_null AND has_value))"""

LATE_LOAD_REPORT = """
WITH r AS (
  SELECT strftime(_loaded_at, '%Y-%m') AS load_month,
         CASE WHEN TRY_CAST(right(time_slot_id, 2) AS INTEGER) BETWEEN 1 AND 12
              THEN TRY_CAST(left(time_slot_id, 4) AS INTEGER) * 12 + TRY_CAST(right(time_slot_id, 2) AS INTEGER) END AS idx,
         year(_loaded_at) * 12 + month(_loaded_at) AS load_idx
  FROM raw_series)
SELECT load_month, count(*) AS rows, count(*) FILTER (WHERE idx IS NULL) AS unparsed,
       count(*) FILTER (WHERE load_idx - idx > 1) AS late, CAST(max(load_idx - idx) AS INTEGER) AS max_delay
FROM r GROUP BY load_month"""

ADJUSTMENT_FLAG_OVERLAP = "WITH " + STAGED_RAW_CTE + """,
p AS (
  SELECT geo_level, category_code, data_type_code, period,
         bool_or(seasonally_adj = 'yes') AND bool_or(seasonally_adj = 'no') AS both_flags
  FROM staged_raw GROUP BY ALL)
SELECT geo_level, category_code, data_type_code, count(*) AS periods, count(*) FILTER (WHERE both_flags) AS both_flags
FROM p GROUP BY ALL HAVING count(*) FILTER (WHERE both_flags) > 0"""

REFRESH_MART = MART + " SELECT * FROM fact"

DIM_DATE = MART + rf""",
d AS (SELECT DISTINCT period FROM staged),
dm AS (SELECT period, {YEAR_SQL} AS year, {MONTH_SQL} AS month FROM d)
SELECT period, year, month, CAST(ceil(month / 3.0) AS INTEGER) AS quarter, {SEASON_SQL} AS season FROM dm"""

DIM_CATEGORY = MART + rf""",
c AS (SELECT DISTINCT category_code FROM staged)
SELECT category_code, {CATEGORY_NAME_SQL} AS category_name FROM c"""

DIMENSION_PROFILE = MART + """
SELECT 'dim_date' AS dimension_name, count(*) AS row_count, min(period) AS min_key, max(period) AS max_key
FROM (SELECT DISTINCT period FROM staged)
UNION ALL
SELECT 'dim_category', count(*), min(category_code), max(category_code) FROM (SELECT DISTINCT category_code FROM staged)
UNION ALL
SELECT 'dim_region', 1, 'US', 'US'"""

QUALITY_REPORT = MART + """,
dd AS (SELECT DISTINCT period FROM staged),
dc AS (SELECT DISTINCT category_code FROM staged),
checks AS (
  SELECT 'stg_series' AS table_name, 'period' AS column_name, 'not_null' AS check_name,
         (SELECT count(*) FROM staged WHERE period IS NULL) AS failures
  UNION ALL SELECT 'stg_series', 'category_code', 'not_null', (SELECT count(*) FROM staged WHERE category_code IS NULL)
  UNION ALL SELECT 'stg_series', 'sales_millions', 'not_null', (SELECT count(*) FROM staged WHERE sales_millions IS NULL)
  UNION ALL SELECT 'dim_date', 'period', 'not_null', (SELECT count(*) FROM dd WHERE period IS NULL)
  UNION ALL SELECT 'dim_date', 'period', 'unique', 0
  UNION ALL SELECT 'dim_category', 'category_code', 'not_null', (SELECT count(*) FROM dc WHERE category_code IS NULL)
  UNION ALL SELECT 'dim_category', 'category_code', 'unique', 0
  UNION ALL SELECT 'dim_region', 'region_code', 'not_null', 0
  UNION ALL SELECT 'dim_region', 'region_code', 'unique', 0
  UNION ALL SELECT 'fact_sales', 'period', 'not_null', (SELECT count(*) FROM fact WHERE period IS NULL)
  UNION ALL SELECT 'fact_sales', 'category_code', 'not_null', (SELECT count(*) FROM fact WHERE category_code IS NULL)
  UNION ALL SELECT 'fact_sales', 'sales_millions', 'not_null', (SELECT count(*) FROM fact WHERE sales_millions IS NULL)
  UNION ALL SELECT 'fact_sales', 'period', 'relationships',
    (SELECT count(*) FROM fact WHERE period IS NOT NULL AND period NOT IN (SELECT period FROM dd WHERE period IS NOT NULL))
  UNION ALL SELECT 'fact_sales', 'category_code', 'relationships',
    (SELECT count(*) FROM fact WHERE category_code IS NOT NULL
       AND category_code NOT IN (SELECT category_code FROM dc WHERE category_code IS NOT NULL)))
SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM checks"""

GROWTH_COVERAGE = MART + """
SELECT count(*) AS fact_rows, count(month_over_month_pct) AS mom_rows, count(year_over_year_pct) AS yoy_rows,
       (SELECT count(*) FROM staged) AS staged_rows, count(*) = (SELECT count(*) FROM staged) AS counts_match
FROM fact"""

FACT_SALES_REFERENCE_KEYS = "WITH " + STAGED_RAW_CTE + """
SELECT period, geo_level AS region_code, category_code, data_type_code, seasonally_adj, sales_millions,
       CASE WHEN b1 > 0 AND sales_millions IS NOT NULL THEN (sales_millions - b1) / b1 END AS month_over_month_pct,
       CASE WHEN b12 > 0 AND sales_millions IS NOT NULL THEN (sales_millions - b12) / b12 END AS year_over_year_pct
FROM (SELECT *, lag(sales_millions, 1) OVER w AS b1, lag(sales_millions, 12) OVER w AS b12 FROM staged_raw
      WINDOW w AS (PARTITION BY geo_level, category_code, data_type_code
                   ORDER BY period, seasonally_adj NULLS FIRST, _loaded_at, sales_millions NULLS FIRST))"""

GROWTH_BY_CALENDAR_MONTH = MART + rf""",
rows AS (SELECT *, {YEAR_SQL} * 12 + {MONTH_SQL} AS idx FROM fact),
canon AS (
  SELECT *, period = printf('%04d-%02d', CAST(floor((idx - 1) / 12) AS INTEGER),
                             CAST(idx - floor((idx - 1) / 12) * 12 AS INTEGER)) AS canonical FROM rows WHERE idx IS NOT NULL),
base AS (
  SELECT region_code, category_code, data_type_code, seasonally_adj, idx, sales_millions AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY region_code, category_code, data_type_code, seasonally_adj, idx
                                 ORDER BY canonical DESC, period DESC) AS rn FROM canon) WHERE rn = 1)
SELECT r.period, r.region_code, r.category_code, r.data_type_code, r.seasonally_adj, r.sales_millions,
       CASE WHEN r.idx IS NOT NULL AND b1.v > 0 AND r.sales_millions IS NOT NULL
            THEN (r.sales_millions - b1.v) / b1.v END AS month_over_month_pct,
       CASE WHEN r.idx IS NOT NULL AND b12.v > 0 AND r.sales_millions IS NOT NULL
            THEN (r.sales_millions - b12.v) / b12.v END AS year_over_year_pct
FROM rows r
LEFT JOIN base b1 ON b1.region_code IS NOT DISTINCT FROM r.region_code AND b1.category_code IS NOT DISTINCT FROM r.category_code
  AND b1.data_type_code IS NOT DISTINCT FROM r.data_type_code AND b1.seasonally_adj IS NOT DISTINCT FROM r.seasonally_adj
  AND b1.idx = r.idx - 1
LEFT JOIN base b12 ON b12.region_code IS NOT DISTINCT FROM r.region_code AND b12.category_code IS NOT DISTINCT FROM r.category_code
  AND b12.data_type_code IS NOT DISTINCT FROM r.data_type_code AND b12.seasonally_adj IS NOT DISTINCT FROM r.seasonally_adj
  AND b12.idx = r.idx - 12"""

RECENT_PERIODS = MART + """
SELECT region_code, period, seasonally_adj, sales_millions, month_over_month_pct, year_over_year_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY region_code ORDER BY period DESC, seasonally_adj ASC NULLS FIRST) AS rn
  FROM fact WHERE category_code = '448' AND data_type_code = 'SM') WHERE rn <= 5"""

SERIES_GAP_REPORT = MART + rf""",
r AS (SELECT *, {YEAR_SQL} * 12 + {MONTH_SQL} AS idx FROM fact WHERE {MONTH_SQL} BETWEEN 1 AND 12),
g AS (SELECT region_code, category_code, data_type_code, seasonally_adj, min(idx) AS lo, max(idx) AS hi, count(DISTINCT idx) AS present
      FROM r WHERE idx IS NOT NULL GROUP BY ALL)
SELECT g.region_code, g.category_code, g.data_type_code, g.seasonally_adj,
       min(period) FILTER (idx = lo) AS first_period, min(period) FILTER (idx = hi) AS last_period,
       CAST(hi - lo + 1 AS INTEGER) AS span, CAST(present AS INTEGER) AS present, CAST(hi - lo + 1 - present AS INTEGER) AS missing
FROM g JOIN r ON r.region_code IS NOT DISTINCT FROM g.region_code AND r.category_code IS NOT DISTINCT FROM g.category_code
  AND r.data_type_code IS NOT DISTINCT FROM g.data_type_code AND r.seasonally_adj IS NOT DISTINCT FROM g.seasonally_adj
GROUP BY g.region_code, g.category_code, g.data_type_code, g.seasonally_adj, lo, hi, present"""

ROLLING_12M_TREND = MART + rf""",
r AS (SELECT *, {YEAR_SQL} * 12 + {MONTH_SQL} AS idx FROM fact
      WHERE data_type_code = 'SM' AND {MONTH_SQL} BETWEEN 1 AND 12 AND {YEAR_SQL} IS NOT NULL)
SELECT period, region_code, category_code, seasonally_adj, CAST(count(*) OVER w AS INTEGER) AS months_present,
       CASE WHEN count(*) OVER w = 12 AND count(sales_millions) OVER w = 12 THEN avg(sales_millions) OVER w END AS rolling_mean
FROM r WINDOW w AS (PARTITION BY region_code, category_code, data_type_code, seasonally_adj ORDER BY idx
                    RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)"""

NEGATIVE_YOY_ALERTS = MART + """
SELECT period, region_code, category_code, seasonally_adj, year_over_year_pct AS yoy, prev_yoy FROM (
  SELECT *, lag(year_over_year_pct) OVER (PARTITION BY region_code, category_code, data_type_code, seasonally_adj
                                          ORDER BY period) AS prev_yoy
  FROM fact WHERE data_type_code = 'SM')
WHERE year_over_year_pct < 0 AND prev_yoy < 0"""

_SALES_CAL = rf""",
sales AS (SELECT region_code, category_code, sales_millions, {YEAR_SQL} AS year, {MONTH_SQL} AS month
          FROM fact WHERE data_type_code = 'SM' AND seasonally_adj = 'no')"""

SEASON_OVER_SEASON = MART + _SALES_CAL + rf""",
s AS (SELECT region_code, category_code, year, {SEASON_SQL} AS season, avg(sales_millions) AS avg_sales
      FROM sales WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL GROUP BY ALL)
SELECT a.region_code, a.category_code, a.year, a.season, a.avg_sales, p.avg_sales AS prev_avg,
       CASE WHEN p.avg_sales > 0 AND a.avg_sales IS NOT NULL THEN (a.avg_sales - p.avg_sales) / p.avg_sales END AS change
FROM s a LEFT JOIN s p ON p.region_code IS NOT DISTINCT FROM a.region_code
  AND p.category_code IS NOT DISTINCT FROM a.category_code AND p.season = a.season AND p.year = a.year - 1"""

DEMAND_VOLATILITY = MART + """
SELECT region_code, category_code, count(month_over_month_pct) AS mom_count,
       CASE WHEN count(month_over_month_pct) >= 2 THEN stddev_samp(month_over_month_pct) END AS mom_stddev,
       avg(sales_millions) AS mean_sales,
       CASE WHEN count(sales_millions) >= 2 AND avg(sales_millions) > 0
            THEN stddev_samp(sales_millions) / avg(sales_millions) END AS cv_sales
FROM fact WHERE data_type_code = 'SM' AND seasonally_adj = 'no' GROUP BY ALL"""

PEAK_MONTH_BY_YEAR = MART + _SALES_CAL + """,
m AS (SELECT category_code, year, month, avg(sales_millions) AS mean FROM sales
      WHERE month BETWEEN 1 AND 12 AND sales_millions IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category_code, year ORDER BY mean DESC, month) AS pk,
                row_number() OVER (PARTITION BY category_code, year ORDER BY mean, month) AS tr FROM m)
SELECT p.category_code, p.year, p.month AS peak_month, p.mean AS peak_mean, t.month AS trough_month, t.mean AS trough_mean
FROM r p JOIN r t ON p.category_code IS NOT DISTINCT FROM t.category_code AND p.year IS NOT DISTINCT FROM t.year
WHERE p.pk = 1 AND t.tr = 1"""

SALES_SLICE = SLICE + rf"""
SELECT period, region_code, year, month, CAST(ceil(month / 3.0) AS INTEGER) AS quarter, {SEASON_SQL} AS season,
       category_name, sales_millions, month_over_month_pct, year_over_year_pct
FROM slice"""

DEMAND_ACTION_CALENDAR = SLICE + rf"""
SELECT month, {MONTH_NAME_SQL} AS month_name, avg(sales_millions) AS avg_sales, {ACTION_SQL} AS action
FROM slice GROUP BY month"""

MONTHLY_TREND = SLICE + rf"""
SELECT year, month, {MONTH_NAME_SQL} AS month_name, avg(sales_millions) AS avg_sales FROM slice GROUP BY year, month"""

SEASONAL_INDEX = SLICE + """
SELECT month, avg(sales_millions) AS month_mean, (SELECT avg(sales_millions) FROM slice) AS overall_mean,
       CASE WHEN avg(sales_millions) IS NOT NULL AND (SELECT avg(sales_millions) FROM slice) > 0
            THEN avg(sales_millions) / (SELECT avg(sales_millions) FROM slice) - 1 END AS seasonal_index
FROM slice GROUP BY month"""

STEEPEST_DROP = SLICE + """,
m AS (SELECT month, avg(sales_millions) AS mean FROM slice WHERE month BETWEEN 1 AND 12 GROUP BY month),
p AS (SELECT a.month AS from_month, b.month AS to_month, (b.mean - a.mean) / a.mean AS change
      FROM m a JOIN m b ON b.month = a.month % 12 + 1 WHERE a.mean > 0 AND b.mean IS NOT NULL)
SELECT from_month, to_month, change FROM p ORDER BY change, from_month LIMIT 1"""

ORDER_WINDOW = SLICE + """,
m AS (SELECT month, avg(sales_millions) AS mean FROM slice GROUP BY month),
pk AS (SELECT month FROM m WHERE mean IS NOT NULL ORDER BY mean DESC, month LIMIT 1),
y AS (SELECT max(year) AS plan_year, count(*) AS n FROM slice)
SELECT (SELECT month FROM pk) AS peak_month, plan_year,
       CASE WHEN (SELECT month FROM pk) BETWEEN 1 AND 12
            THEN CAST(make_date(plan_year, (SELECT month FROM pk), 1) - INTERVAL 56 DAY AS DATE) END AS order_open,
       CASE WHEN (SELECT month FROM pk) BETWEEN 1 AND 12
            THEN CAST(make_date(plan_year, (SELECT month FROM pk), 1) - INTERVAL 42 DAY AS DATE) END AS order_close
FROM y WHERE n > 0"""

DEC_JAN_DROP = SLICE + """,
a AS (SELECT avg(sales_millions) FILTER (WHERE month = 12) AS dec_mean, avg(sales_millions) FILTER (WHERE month = 1) AS jan_mean,
             count(*) FILTER (WHERE month = 12) AS nd, count(*) FILTER (WHERE month = 1) AS nj FROM slice)
SELECT dec_mean, jan_mean,
       CASE WHEN dec_mean IS NOT NULL AND dec_mean <> 0 AND jan_mean IS NOT NULL THEN (jan_mean - dec_mean) / dec_mean END AS change
FROM a WHERE nd > 0 AND nj > 0"""

_KPI_BODY = """
m AS (SELECT {by} month, sum(sales_millions) AS s, count(sales_millions) AS c, count(*) AS n FROM {src} GROUP BY ALL),
mm AS (SELECT *, CASE WHEN c > 0 THEN s / c END AS mean FROM m),
k AS (
  SELECT {by} sum(n) AS n_rows, CASE WHEN sum(c) > 0 THEN sum(s) / sum(c) END AS overall_mean,
         CASE WHEN sum(c) FILTER (WHERE month IN (10, 11, 12)) > 0
              THEN sum(s) FILTER (WHERE month IN (10, 11, 12)) / sum(c) FILTER (WHERE month IN (10, 11, 12)) END AS q,
         arg_max_null(month, (mean, -month)) FILTER (WHERE mean IS NOT NULL) AS peak_month,
         arg_min_null(month, (mean, month)) FILTER (WHERE mean IS NOT NULL) AS trough_month,
         max(mean) FILTER (WHERE month = 12) AS d, max(mean) FILTER (WHERE month = 1) AS j
  FROM mm GROUP BY ALL),
kp AS (
  SELECT {by} n_rows, overall_mean,
         CASE WHEN overall_mean IS NULL OR overall_mean <= 0 THEN 0.0 WHEN q IS NULL THEN NULL
              ELSE (q - overall_mean) / overall_mean END AS q4_uplift,
         peak_month, trough_month,
         CASE WHEN d IS NOT NULL AND j IS NOT NULL AND d <> 0 THEN (j - d) / d END AS dec_to_jan, d AS dec_mean
  FROM k)"""

FORMAT_KPIS = SLICE + "," + _KPI_BODY.format(by="", src="slice") + """
SELECT CASE WHEN dec_mean IS NOT NULL THEN '$' || format('{:,.0f}', dec_mean) || 'M' END AS dec_avg_text,
       CASE WHEN dec_to_jan IS NOT NULL THEN format('{:.0f}', dec_to_jan * 100) || '%' END AS dec_to_jan_text,
       CASE WHEN q4_uplift IS NOT NULL AND n_rows > 0 THEN format('{:+.1f}', q4_uplift * 100) || '%' END AS q4_uplift_text
FROM kp"""

KPIS_BY_REGION_CATEGORY = MART + "," + CALENDAR_CTE + """,
sl AS (SELECT * FROM fact_cal WHERE data_type_code = 'SM' AND seasonally_adj = 'no' AND year BETWEEN 2019 AND 2024),""" + \
    _KPI_BODY.format(by="region_code, category_code,", src="sl") + """
SELECT region_code, category_code, n_rows, overall_mean, q4_uplift, peak_month, trough_month, dec_to_jan FROM kp"""

LATEST_KPIS = SLICE + """
SELECT region_code, category_name, max(period) AS period,
       arg_max_null(sales_millions, period) AS sales_millions, arg_max_null(month_over_month_pct, period) AS month_over_month_pct,
       arg_max_null(year_over_year_pct, period) AS year_over_year_pct
FROM slice GROUP BY ALL"""

CATEGORY_TREND = SLICE + """
SELECT period, region_code, category_name, year_over_year_pct AS yoy FROM slice WHERE year_over_year_pct IS NOT NULL"""

SEASONAL_PROFILE_BY_CATEGORY = MART + "," + CALENDAR_CTE + rf"""
SELECT category_code, month, count(*) AS n_rows, avg(sales_millions) AS avg_sales, {ACTION_SQL} AS action
FROM fact_cal WHERE data_type_code = 'SM' AND seasonally_adj = 'no' AND year BETWEEN 2019 AND 2024
GROUP BY category_code, month"""

SELECT_CATEGORIES = MART + rf""",
dc AS (SELECT category_code, {CATEGORY_NAME_SQL} AS category_name FROM (SELECT DISTINCT category_code FROM staged)),
named AS (SELECT * FROM dc WHERE category_name IN ('Clothing Stores', 'Clothing and Clothing Accessories Stores'))
SELECT * FROM named
UNION ALL
SELECT * FROM (SELECT * FROM dc WHERE category_name IS NOT NULL ORDER BY category_name, category_code LIMIT 2)
WHERE NOT EXISTS (SELECT 1 FROM named)"""

_REQUESTS = MART + "," + CALENDAR_CTE + """,
sales AS (SELECT * FROM fact_cal WHERE data_type_code = 'SM' AND seasonally_adj = 'no' AND year IS NOT NULL),
codes AS (SELECT request_id, unnest(list_distinct(category_codes)) AS category_code, year_min, year_max
          FROM filter_requests),
rs AS (SELECT c.request_id, s.* FROM codes c JOIN sales s ON s.category_code = c.category_code
       AND s.year BETWEEN c.year_min AND c.year_max)"""

SLICES_PER_REQUEST = _REQUESTS + """
SELECT request_id, period, region_code, category_name, year, month, sales_millions, month_over_month_pct,
       year_over_year_pct FROM rs"""

DASHBOARD_KPIS_PER_REQUEST = _REQUESTS + "," + _KPI_BODY.format(by="request_id,", src="rs") + """
SELECT r.request_id,
       CASE WHEN r.category_codes IS NULL OR len(r.category_codes) = 0 THEN 'no_categories'
            WHEN coalesce(kp.n_rows, 0) = 0 THEN 'no_data' ELSE 'ok' END AS status,
       CASE WHEN r.category_codes IS NULL OR len(r.category_codes) = 0 THEN 0 ELSE coalesce(kp.n_rows, 0) END AS n_rows,
       CASE WHEN coalesce(kp.n_rows, 0) > 0 AND len(r.category_codes) > 0 THEN kp.q4_uplift END AS q4_uplift,
       CASE WHEN coalesce(kp.n_rows, 0) > 0 AND len(r.category_codes) > 0 THEN kp.peak_month END AS peak_month,
       CASE WHEN coalesce(kp.n_rows, 0) > 0 AND len(r.category_codes) > 0 THEN kp.trough_month END AS trough_month,
       CASE WHEN coalesce(kp.n_rows, 0) > 0 AND len(r.category_codes) > 0 THEN kp.dec_to_jan END AS dec_to_jan
FROM filter_requests r LEFT JOIN kp ON kp.request_id = r.request_id"""

INVENTORY_TO_SALES_CHECK = MART + """,
m AS (SELECT region_code, category_code, seasonally_adj, period,
             max(sales_millions) FILTER (WHERE data_type_code = 'IM') AS inventories,
             max(sales_millions) FILTER (WHERE data_type_code = 'SM') AS sales,
             max(sales_millions) FILTER (WHERE data_type_code = 'IR') AS published_ratio
      FROM fact WHERE data_type_code IN ('IM', 'SM', 'IR') GROUP BY ALL)
SELECT *, CASE WHEN sales > 0 THEN inventories / sales END AS computed_ratio,
       published_ratio - CASE WHEN sales > 0 THEN inventories / sales END AS difference,
       CASE WHEN sales > 0 THEN abs(published_ratio - inventories / sales) > 0.01 ELSE TRUE END AS disagrees
FROM m WHERE inventories IS NOT NULL AND sales IS NOT NULL AND published_ratio IS NOT NULL"""

# --- loads from stored API responses ---------------------------------------------------

_DECODED = r"""
parsed AS (
  SELECT payload_id, request_month, http_status, geo, fetched_at, body,
         CASE WHEN body IS NULL THEN NULL
              WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
                   AND coalesce(list_bool_and(list_transform(
                         CAST(json_extract(CAST(body AS JSON), '$[*]') AS JSON[]), lambda x: json_type(x) = 'ARRAY')), TRUE)
              THEN CAST(body AS JSON) END AS j
  FROM api_payloads),
recs AS (
  SELECT p.geo, p.fetched_at, CAST(json_extract(p.j, '$[0]') AS VARCHAR[]) AS header,
         json_extract(p.j, '$[' || i || ']') AS rec
  FROM parsed p, range(1, CAST(json_array_length(p.j) AS BIGINT)) t(i)
  WHERE p.j IS NOT NULL AND json_array_length(p.j) > 1),
decoded AS (
  SELECT json_extract_string(rec, '$[' || (list_position(header, 'cell_value') - 1) || ']') AS cell_value,
         json_extract_string(rec, '$[' || (list_position(header, 'error_data') - 1) || ']') AS error_data,
         coalesce(nullif(json_extract_string(rec, '$[' || (list_position(header, 'time') - 1) || ']'), ''),
                  json_extract_string(rec, '$[' || (list_position(header, 'time_slot_id') - 1) || ']')) AS time_slot_id,
         json_extract_string(rec, '$[' || (list_position(header, 'seasonally_adj') - 1) || ']') AS seasonally_adj,
         json_extract_string(rec, '$[' || (list_position(header, 'category_code') - 1) || ']') AS category_code,
         json_extract_string(rec, '$[' || (list_position(header, 'data_type_code') - 1) || ']') AS data_type_code,
         geo AS geo_level, fetched_at AS _loaded_at
  FROM recs)"""

PAYLOAD_DECODE_ERRORS = "WITH " + _DECODED + """
SELECT payload_id, request_month, http_status,
       CASE WHEN body IS NULL THEN 'null_body' WHEN j IS NULL THEN 'undecodable'
            WHEN json_array_length(j) <= 1 THEN 'header_only' END AS reason
FROM parsed WHERE body IS NULL OR j IS NULL OR json_array_length(j) <= 1"""

LOAD_SERIES_SNAPSHOT = "WITH " + _DECODED + " SELECT * FROM decoded"

MERGE_PAYLOADS_INTO_SERIES = "WITH " + CURRENT_CTE + "," + _DECODED + """,
both_sides AS (SELECT *, 0 AS src FROM current_records UNION ALL SELECT *, 1 AS src FROM decoded)
SELECT cell_value, error_data, time_slot_id, seasonally_adj, category_code, data_type_code, geo_level, _loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY geo_level, category_code, data_type_code, seasonally_adj, time_slot_id
                               ORDER BY _loaded_at DESC, src DESC, cell_value DESC NULLS LAST, error_data DESC NULLS LAST) AS rn
  FROM both_sides) WHERE rn = 1"""

# --- pages ------------------------------------------------------------------------------

SLUG_SQL = r"""left(regexp_replace(regexp_replace(regexp_replace(url, 'https?://', '', 'g'), '[^a-zA-Z0-9]+', '_', 'g'),
                     '^_+|_+$', '', 'g'), 100)"""

ATTEMPTS_CTE = rf"""
attempts AS (
  SELECT *, CASE WHEN status = 'loaded' THEN text END AS resolved,
         CASE WHEN status = 'loaded' THEN {SLUG_SQL} END AS slug
  FROM (SELECT *, CASE WHEN error IS NOT NULL THEN 'failed' WHEN text = '' THEN 'empty' ELSE 'loaded' END AS status
        FROM (SELECT *, coalesce(nullif(markdown, ''), nullif(content, ''), '') AS text FROM scrape_results)))"""

URL_SLUG = f"SELECT target_id, url, {SLUG_SQL} AS slug FROM scrape_targets"

INGEST_PAGES = "WITH " + ATTEMPTS_CTE + """
SELECT fetch_id, run_id, url, source_name, status, resolved AS content, slug, scraped_at FROM attempts"""

LOAD_SUMMARY = "WITH " + ATTEMPTS_CTE + """
SELECT run_id, count(*) AS attempts, count(DISTINCT target_id) AS distinct_targets,
       count(*) FILTER (WHERE status = 'loaded') AS loaded, count(*) FILTER (WHERE status = 'empty') AS empty,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       coalesce(sum(length(resolved)) FILTER (WHERE status = 'loaded'), 0) AS loaded_chars
FROM attempts GROUP BY run_id"""

RUN_TARGET_OUTCOME = "WITH " + ATTEMPTS_CTE + """
SELECT run_id, target_id, count(*) AS tries, arg_max(fetch_id, (scraped_at, fetch_id)) AS final_fetch_id,
       arg_max(status, (scraped_at, fetch_id)) AS final_status, bool_or(status = 'loaded') AS ever_loaded
FROM attempts GROUP BY ALL"""

TARGET_COVERAGE = "WITH " + ATTEMPTS_CTE + """,
a AS (SELECT target_id, count(*) AS attempts, count(*) FILTER (WHERE status = 'loaded') AS loaded,
             arg_max(status, (scraped_at, fetch_id)) AS last_status,
             max(scraped_at) FILTER (WHERE status = 'loaded') AS last_loaded
      FROM attempts GROUP BY target_id)
SELECT t.target_id, t.url, coalesce(a.attempts, 0) AS attempts, coalesce(a.loaded, 0) AS loaded, a.last_status, a.last_loaded
FROM scrape_targets t LEFT JOIN a ON a.target_id = t.target_id"""

SOURCE_HEALTH = "WITH " + ATTEMPTS_CTE + """
SELECT source_name, count(*) AS attempts, count(*) FILTER (WHERE status = 'loaded') AS loaded,
       count(*) FILTER (WHERE status = 'empty') AS empty, count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'loaded'
                        AND length(trim(resolved, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) < 300)
         AS short_pages,
       quantile_disc(length(resolved), 0.5) FILTER (WHERE status = 'loaded') AS median_chars
FROM attempts GROUP BY source_name"""

ORPHAN_FETCH_RESULTS = """
SELECT r.fetch_id, r.target_id, r.url,
       CASE WHEN t.target_id IS NULL THEN 'missing_target' ELSE 'url_mismatch' END AS reason
FROM scrape_results r LEFT JOIN scrape_targets t ON t.target_id = r.target_id
WHERE t.target_id IS NULL OR r.url IS DISTINCT FROM t.url"""

PAGE_HISTORY_DEDUP = """
SELECT url, source_name, content, scraped_at, min(_loaded_at) AS _loaded_at FROM raw_pages GROUP BY ALL"""

PAGES_BY_SOURCE = "SELECT source_name, count(*) AS pages, min(scraped_at) AS first_scraped FROM raw_pages GROUP BY ALL"

CONTENT_CHANGE_HISTORY = """
WITH d AS (SELECT url, source_name, content, scraped_at FROM raw_pages GROUP BY ALL),
l AS (SELECT *, lag(content) OVER (PARTITION BY url ORDER BY scraped_at, content) AS prev FROM d)
SELECT url, count(*) AS scrapes, count(DISTINCT content) AS distinct_contents,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> content) AS changes,
       min(scraped_at) AS first_scraped, max(scraped_at) AS last_scraped
FROM l GROUP BY url"""

_WINNERS = rf"""
w AS (SELECT {SLUG_SQL} AS slug, * FROM raw_pages),
win AS (SELECT slug, arg_max_null(url, (scraped_at, url, content, source_name)) AS url,
               arg_max_null(source_name, (scraped_at, url, content, source_name)) AS source_name,
               max(scraped_at) AS scraped_at,
               arg_max_null(content, (scraped_at, url, content, source_name)) AS content, count(*) AS versions
        FROM w GROUP BY slug)"""

CORPUS_INDEX = "WITH " + _WINNERS + """
SELECT slug, url, source_name, scraped_at, length(content) AS n_chars, versions FROM win"""

EXPORT_MARKDOWN_MANIFEST = "WITH " + _WINNERS + """
SELECT slug || '.md' AS file_name, url, strlen(content) AS n_bytes FROM win"""

STREAM_SERIES_CURRENT = CURRENT_SERIES_SNAPSHOT

STREAM_PAGE_HISTORY = "WITH " + ATTEMPTS_CTE + """
SELECT fetch_id, url, source_name, resolved AS content, scraped_at FROM attempts WHERE status = 'loaded'"""

STREAM_LOAD_QUALITY = r"""
WITH r AS (
  SELECT CAST(_loaded_at AS DATE) AS load_date,
         cell_value IS NULL OR cell_value IN ('(NA)', '(S)', '(D)', '(X)') AS sup,
         time_slot_id IS NULL OR time_slot_id = '0' AS badp, """ + MEASURE_SQL + r""" AS v
  FROM raw_series)
SELECT load_date, count(*) AS rows, count(*) FILTER (WHERE sup) AS suppressed,
       count(*) FILTER (WHERE NOT sup AND badp) AS bad_period,
       count(*) FILTER (WHERE NOT sup AND NOT badp AND v IS NULL) AS unreadable
FROM r GROUP BY load_date"""

# Each category's part of its region's retail total (category 44), unadjusted sales.
CATEGORY_SHARE_OF_RETAIL = "WITH " + CURRENT_CTE.replace("raw_series", "survey_series") + "," + STAGED_CTE + r""",
sales AS (
  SELECT geo_level AS region_code, category_code, period, TRY_CAST(right(period, 2) AS INT) AS month, sales_millions
  FROM staged WHERE data_type_code = 'SM' AND seasonally_adj = 'no'
    AND TRY_CAST(left(period, 4) AS INT) IS NOT NULL AND TRY_CAST(right(period, 2) AS INT) BETWEEN 1 AND 12),
shares AS (
  SELECT s.*, t.sales_millions AS retail_total,
         CASE WHEN t.sales_millions > 0 THEN s.sales_millions / t.sales_millions END AS share
  FROM sales s LEFT JOIN sales t ON t.category_code = '44' AND t.region_code = s.region_code AND t.period = s.period
  WHERE s.category_code IS NULL OR s.category_code NOT IN ('44', '44X72', '722')),
means AS (
  SELECT *, avg(share) OVER (PARTITION BY region_code, category_code, month) AS month_share,
         avg(share) OVER (PARTITION BY region_code, category_code) AS usual FROM shares)
SELECT region_code, category_code, period, month, sales_millions, retail_total, share, month_share,
       CASE WHEN usual > 0 THEN month_share / usual END AS share_index
FROM means"""

# Spans of equal values over the load times of each record.
SERIES_VALUE_HISTORY = r"""
WITH loads AS (
  SELECT geo_level, category_code, data_type_code, seasonally_adj, time_slot_id, _loaded_at, max(cell_value) AS cell_value
  FROM raw_series GROUP BY ALL),
starts AS (
  SELECT * FROM loads
  WINDOW w AS (PARTITION BY geo_level, category_code, data_type_code, seasonally_adj, time_slot_id ORDER BY _loaded_at)
  QUALIFY row_number() OVER w = 1 OR lag(cell_value) OVER w IS DISTINCT FROM cell_value)
SELECT geo_level, category_code, data_type_code, seasonally_adj, time_slot_id, cell_value, _loaded_at AS valid_from,
       lead(_loaded_at) OVER w AS valid_to, lead(_loaded_at) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY geo_level, category_code, data_type_code, seasonally_adj, time_slot_id ORDER BY _loaded_at)"""


# Query name -> reference statement.
REFERENCE_SQL: dict[str, str] = {
    "category_share_of_retail": CATEGORY_SHARE_OF_RETAIL,
    "series_value_history": SERIES_VALUE_HISTORY,
    "stage_series": STAGE_SERIES,
    "current_series_snapshot": CURRENT_SERIES_SNAPSHOT,
    "series_as_of": SERIES_AS_OF,
    "raw_profile": RAW_PROFILE,
    "measure_type_counts": MEASURE_TYPE_COUNTS,
    "table_row_counts": TABLE_ROW_COUNTS,
    "null_measure_rows": NULL_MEASURE_ROWS,
    "duplicate_series_records": DUPLICATE_SERIES_RECORDS,
    "revision_report": REVISION_REPORT,
    "late_load_report": LATE_LOAD_REPORT,
    "adjustment_flag_overlap": ADJUSTMENT_FLAG_OVERLAP,
    "refresh_mart": REFRESH_MART,
    "incremental_mart_refresh": REFRESH_MART,
    "dim_date": DIM_DATE,
    "dim_category": DIM_CATEGORY,
    "dimension_profile": DIMENSION_PROFILE,
    "quality_report": QUALITY_REPORT,
    "growth_coverage": GROWTH_COVERAGE,
    "fact_sales_reference_keys": FACT_SALES_REFERENCE_KEYS,
    "growth_by_calendar_month": GROWTH_BY_CALENDAR_MONTH,
    "recent_periods": RECENT_PERIODS,
    "series_gap_report": SERIES_GAP_REPORT,
    "rolling_12m_trend": ROLLING_12M_TREND,
    "negative_yoy_alerts": NEGATIVE_YOY_ALERTS,
    "season_over_season": SEASON_OVER_SEASON,
    "demand_volatility": DEMAND_VOLATILITY,
    "peak_month_by_year": PEAK_MONTH_BY_YEAR,
    "sales_slice": SALES_SLICE,
    "demand_action_calendar": DEMAND_ACTION_CALENDAR,
    "monthly_trend": MONTHLY_TREND,
    "seasonal_index": SEASONAL_INDEX,
    "steepest_drop": STEEPEST_DROP,
    "order_window": ORDER_WINDOW,
    "dec_jan_drop": DEC_JAN_DROP,
    "format_kpis": FORMAT_KPIS,
    "kpis_by_region_category": KPIS_BY_REGION_CATEGORY,
    "latest_kpis": LATEST_KPIS,
    "category_trend": CATEGORY_TREND,
    "seasonal_profile_by_category": SEASONAL_PROFILE_BY_CATEGORY,
    "select_categories": SELECT_CATEGORIES,
    "slices_per_request": SLICES_PER_REQUEST,
    "dashboard_kpis_per_request": DASHBOARD_KPIS_PER_REQUEST,
    "inventory_to_sales_check": INVENTORY_TO_SALES_CHECK,
    "payload_decode_errors": PAYLOAD_DECODE_ERRORS,
    "load_series_snapshot": LOAD_SERIES_SNAPSHOT,
    "merge_payloads_into_series": MERGE_PAYLOADS_INTO_SERIES,
    "url_slug": URL_SLUG,
    "ingest_pages": INGEST_PAGES,
    "load_summary": LOAD_SUMMARY,
    "run_target_outcome": RUN_TARGET_OUTCOME,
    "target_coverage": TARGET_COVERAGE,
    "source_health": SOURCE_HEALTH,
    "orphan_fetch_results": ORPHAN_FETCH_RESULTS,
    "page_history_dedup": PAGE_HISTORY_DEDUP,
    "pages_by_source": PAGES_BY_SOURCE,
    "content_change_history": CONTENT_CHANGE_HISTORY,
    "corpus_index": CORPUS_INDEX,
    "export_markdown_manifest": EXPORT_MARKDOWN_MANIFEST,
    "stream_series_current": STREAM_SERIES_CURRENT,
    "stream_page_history": STREAM_PAGE_HISTORY,
    "stream_load_quality": STREAM_LOAD_QUALITY,
}
