"""Reference SQL (DuckDB dialect) stating what the transaction jobs return.

Each constant reads the input tables as views named after them and is used by
the tests to check the Spark jobs row for row.
"""

# The cleaned, deduplicated and enriched transaction fact.
TRANSACTIONS_FACT_SQL = r"""
WITH parsed AS (
  SELECT txn_id, customer_id, product_id,
    COALESCE(
      CASE WHEN regexp_full_match(trim(ts), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
           THEN try_strptime(trim(ts), '%Y-%m-%dT%H:%M:%SZ') END,
      CASE WHEN regexp_full_match(trim(ts), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
           THEN CAST(try_strptime(trim(ts), '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC' AS TIMESTAMP) END,
      CASE WHEN regexp_full_match(trim(ts), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(trim(ts), '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(trim(ts), '\d{4}/\d{2}/\d{2} \d{2}:\d{2}')
           THEN try_strptime(trim(ts), '%Y/%m/%d %H:%M') END) AS ts,
    CASE WHEN status IN ('paid', 'Paid', 'PAID') THEN 'paid'
         WHEN status = 'cancelled' THEN 'cancelled'
         WHEN status IN ('refunded', 'Refunded') THEN 'refunded' END AS status,
    currency,
    CASE WHEN regexp_full_match(replace(translate(trim(amount), '$€', ''), ',', '.'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(replace(translate(trim(amount), '$€', ''), ',', '.') AS DOUBLE) END AS amount,
    ingest_ts
  FROM transactions
), complete AS (
  SELECT * FROM parsed
  WHERE txn_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND ts IS NOT NULL AND status IS NOT NULL
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ts, ingest_ts) AS rn FROM complete) WHERE rn = 1
)
SELECT f.txn_id, f.customer_id, f.product_id, f.ts, CAST(f.ts AS DATE) AS date, strftime(f.ts, '%Y-%m') AS month,
       s.country, r.region, p.category, f.status, f.currency, f.amount,
       f.amount * CAST(x.rate_to_usd AS DOUBLE) AS amount_usd
FROM firsts f
LEFT JOIN shoppers s ON f.customer_id = s.customer_id
LEFT JOIN products p ON f.product_id = p.product_id
LEFT JOIN country_region r ON s.country = r.country
LEFT JOIN fx_rates x ON f.currency = x.currency
"""

# Paid USD totals per date, region, country and category.
TRANSACTIONS_DAILY_SQL = f"""
SELECT date, region, country, category, COALESCE(SUM(amount_usd), 0) AS total_usd, COUNT(*) AS n
FROM ({TRANSACTIONS_FACT_SQL}) fact
WHERE status = 'paid' AND date IS NOT NULL AND region IS NOT NULL AND country IS NOT NULL AND category IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

# Ten regions with the largest USD total, all statuses.
TOP_REGIONS_SQL = f"""
SELECT region, COALESCE(SUM(amount_usd), 0) AS total_usd
FROM ({TRANSACTIONS_FACT_SQL}) fact WHERE region IS NOT NULL
GROUP BY region ORDER BY total_usd DESC, region LIMIT 10
"""

# Percentage of fact rows per non-null currency text.
CURRENCY_SHARE_SQL = f"""
SELECT currency, COUNT(*) AS n, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS percent
FROM ({TRANSACTIONS_FACT_SQL}) fact WHERE currency IS NOT NULL GROUP BY currency
"""

# Distinct customers per transaction month.
ACTIVE_CUSTOMERS_BY_MONTH_SQL = f"""
SELECT month, COUNT(DISTINCT customer_id) AS clientes_activos
FROM ({TRANSACTIONS_FACT_SQL}) fact WHERE month IS NOT NULL GROUP BY month
"""

# Distinct customers per region.
ACTIVE_CUSTOMERS_BY_REGION_SQL = f"""
SELECT region, COUNT(DISTINCT customer_id) AS clientes
FROM ({TRANSACTIONS_FACT_SQL}) fact WHERE region IS NOT NULL GROUP BY region
"""

# USD amount statistics per category.
TICKET_BY_CATEGORY_SQL = f"""
SELECT category, COUNT(amount_usd) AS count, AVG(amount_usd) AS mean, STDDEV_SAMP(amount_usd) AS std,
       MIN(amount_usd) AS min, MAX(amount_usd) AS max
FROM ({TRANSACTIONS_FACT_SQL}) fact WHERE category IS NOT NULL GROUP BY category
"""

# Ten least frequent country and category pairs.
RARE_COUNTRY_CATEGORY_SQL = f"""
SELECT country, category, COUNT(*) AS n
FROM ({TRANSACTIONS_FACT_SQL}) fact WHERE country IS NOT NULL AND category IS NOT NULL
GROUP BY 1, 2 ORDER BY n, country, category LIMIT 10
"""

# Transaction ids sent more than once.
TXN_DUPLICATE_COUNT_SQL = """
SELECT txn_id, COUNT(*) AS copies, COUNT(DISTINCT status) AS distinct_status
FROM transactions WHERE txn_id IS NOT NULL GROUP BY txn_id HAVING COUNT(*) > 1
"""

# Key statistics of the four lookups.
LOOKUP_CARDINALITY_CHECK_SQL = """
WITH k AS (
  SELECT 'shoppers' AS lookup, 'customer_id' AS key, customer_id AS v FROM shoppers
  UNION ALL SELECT 'products', 'product_id', product_id FROM products
  UNION ALL SELECT 'country_region', 'country', country FROM country_region
  UNION ALL SELECT 'fx_rates', 'currency', currency FROM fx_rates
), g AS (SELECT lookup, key, v, COUNT(*) AS n FROM k GROUP BY ALL)
SELECT lookup, key, SUM(n) AS rows, COUNT(v) AS distinct_keys,
       COUNT(*) FILTER (WHERE v IS NOT NULL AND n > 1) AS repeated_keys,
       COALESCE(SUM(n) FILTER (WHERE v IS NULL), 0) AS null_keys,
       COUNT(*) FILTER (WHERE v IS NOT NULL AND n > 1) = 0 AS ok
FROM g GROUP BY lookup, key
"""

# Null count of every fact column.
TRANSACTIONS_NULL_PROFILE_SQL = f"""
SELECT "column", COUNT(*) FILTER (WHERE value IS NULL) AS nulls
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ({TRANSACTIONS_FACT_SQL}) fact)
UNPIVOT INCLUDE NULLS (value FOR "column" IN (COLUMNS(*)))
GROUP BY "column"
"""

# Trailing seven-row mean of the paid daily total.
DAILY_REVENUE_MOVING_AVERAGE_SQL = f"""
SELECT date, region, country, category, total_usd, n,
       AVG(total_usd) OVER (ORDER BY date, region, country, category ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling7
FROM ({TRANSACTIONS_DAILY_SQL}) daily
"""

# Shapes, repeated ids and unparseable times of the outputs.
TRANSACTIONS_SUMMARY_SQL = f"""
SELECT f.fact_rows, 13 AS fact_cols, d.daily_rows, 7 AS daily_cols, f.duplicates_txn_id, f.invalid_ts
FROM (SELECT COUNT(*) AS fact_rows, COUNT(*) - COUNT(DISTINCT txn_id) AS duplicates_txn_id,
             COUNT(*) FILTER (WHERE ts IS NULL) AS invalid_ts FROM ({TRANSACTIONS_FACT_SQL}) x) f,
     (SELECT COUNT(*) AS daily_rows FROM ({TRANSACTIONS_DAILY_SQL}) y) d
"""

# Format class of each raw transaction and signup time text.
TS_FORMAT_CENSUS_SQL = r"""
WITH t AS (
  SELECT 'transactions' AS source, ts AS v FROM transactions
  UNION ALL SELECT 'shoppers', signup_ts FROM shoppers
)
SELECT source,
  CASE
    WHEN v IS NULL THEN 'null'
    WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
         AND try_strptime(v, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL THEN 'iso_z'
    WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}:\d{2}')
         AND try_strptime(v, '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL THEN 'iso_offset'
    WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'iso_space'
    WHEN regexp_full_match(v, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}')
         AND try_strptime(v, '%Y/%m/%d %H:%M') IS NOT NULL THEN 'slash_minute'
    ELSE 'unrecognised' END AS format,
  COUNT(*) AS n
FROM t GROUP BY ALL
"""
