"""Shared SQL building blocks of the reference queries.

The reference queries restate what a job returns in plain SQL over the source
tables, registered as views under their own names.  The tests run them with
DuckDB and compare the results with the Spark jobs.
"""

# The customer table: users (exact repeats once) left-joined to insurance and
# vehicle on id, NaN premiums as null, labels as stored.
CUSTOMERS_CTE = r"""
u AS (SELECT DISTINCT id, gender, age, region_code, policy_sales_channel FROM users),
v AS (SELECT DISTINCT id, driving_license, vehicle_age, vehicle_damage FROM vehicle),
customers AS (
  SELECT u.id, u.gender, u.age, u.region_code, u.policy_sales_channel,
         i.previously_insured,
         CASE WHEN isnan(i.annual_premium) THEN NULL ELSE i.annual_premium END AS annual_premium,
         i.vintage, i.response, v.driving_license, v.vehicle_age, v.vehicle_damage
  FROM u LEFT JOIN insurance i ON u.id = i.id LEFT JOIN v ON u.id = v.id
)"""

# The customer table with canonical labels; other labels become null.
CLEAN_CUSTOMERS_CTE = CUSTOMERS_CTE + r""",
clean AS (
  SELECT id,
         CASE lower(regexp_replace(gender, '^\s+|\s+$', '', 'g'))
              WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' END AS gender,
         age, region_code, policy_sales_channel, previously_insured, annual_premium, vintage,
         response, driving_license,
         CASE lower(regexp_replace(vehicle_age, '\s+', '', 'g'))
              WHEN '<1year' THEN '< 1 Year' WHEN '1-2year' THEN '1-2 Year'
              WHEN '>2years' THEN '> 2 Years' END AS vehicle_age,
         CASE lower(regexp_replace(vehicle_damage, '^\s+|\s+$', '', 'g'))
              WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS vehicle_damage
  FROM customers
)"""

# Users (exact repeats once) left-joined to insurance only.
USERS_INSURANCE_CTE = r"""
u AS (SELECT DISTINCT id, gender, age, region_code, policy_sales_channel FROM users),
ui AS (
  SELECT u.id, u.gender, u.age, u.region_code, u.policy_sales_channel, i.previously_insured,
         CASE WHEN isnan(i.annual_premium) THEN NULL ELSE i.annual_premium END AS annual_premium,
         i.vintage, i.response
  FROM u LEFT JOIN insurance i ON u.id = i.id
)"""

# Stored scores (exact repeats once, null scores dropped) with known labels,
# ranked per model by score descending then id, with running hits and totals.
RANKED_SCORES_CTE = r"""
ms AS (SELECT DISTINCT id, model, score FROM model_scores WHERE score IS NOT NULL),
e AS (
  SELECT ms.model, ms.id, ms.score, i.response
  FROM ms JOIN insurance i ON ms.id = i.id
  WHERE i.response IS NOT NULL
),
r AS (
  SELECT model, id, score, response,
         row_number() OVER (PARTITION BY model ORDER BY score DESC, id) AS rank,
         CAST(sum(CASE WHEN response = 1 THEN 1 ELSE 0 END) OVER (
              PARTITION BY model ORDER BY score DESC, id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS hits,
         count(*) OVER (PARTITION BY model) AS n,
         CAST(sum(CASE WHEN response = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY model) AS BIGINT) AS p
  FROM e
)"""
