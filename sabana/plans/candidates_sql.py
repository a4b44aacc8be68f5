"""Reference SQL (DuckDB dialect) for the candidate and listing audits."""

# Candidate rows whose lower-cased e-mail occurs more than once.
CANDIDATE_EMAIL_DUPLICATES_SQL = """
WITH c AS (SELECT id, lower(email) AS email, first_name, last_name FROM candidates WHERE email IS NOT NULL)
SELECT id, email, first_name, last_name, COUNT(*) OVER (PARTITION BY email) AS copies FROM c
QUALIFY COUNT(*) OVER (PARTITION BY email) > 1
"""

# Surplus repeated listing rows, by whole row and by listing id.
LISTING_DUPLICATE_COUNT_SQL = """
WITH r AS (
  SELECT COUNT(*) AS n FROM car_listings
  GROUP BY listing_id, brand, model, year, mileage_km, price_usd, city, state, fuel, transmission,
           seller_type, listing_date, url, source
), i AS (SELECT COUNT(*) AS n FROM car_listings GROUP BY listing_id)
SELECT 'row' AS scope, SUM(n - 1) AS surplus, COUNT(*) FILTER (WHERE n > 1) AS groups FROM r
UNION ALL
SELECT 'listing_id', SUM(n - 1), COUNT(*) FILTER (WHERE n > 1) FROM i
"""
