"""Reference SQL (DuckDB) for the jobs that combine or extend both marts."""

from __future__ import annotations

from starmart.plans.education_sql import SCHOOL_VIEW_SQL
from starmart.plans.metrics_sql import CONFORMED_LGA_DIMENSION_SQL, METRICS_FACT_SQL
from starmart.plans.returns_sql import CURRENT_RETURNS_SQL
from starmart.plans.services_sql import HEALTH_STAGING_SQL, REVENUE_MONTHLY_BY_LGA_SQL
from starmart.plans.sql_forms import strip_sql, title_sql

MART_RECONCILIATION_SQL = f"""
WITH found AS (
  SELECT lga, enrollment_total AS n, 'current' AS origin FROM ({CURRENT_RETURNS_SQL}) WHERE year = 2024
  UNION ALL SELECT lga_name, enrollment_total, 'dashboard' FROM ({SCHOOL_VIEW_SQL})
  UNION ALL SELECT {title_sql(strip_sql("lga_name"))}, enrollment_total, 'report'
            FROM ({METRICS_FACT_SQL}) JOIN ({CONFORMED_LGA_DIMENSION_SQL}) USING (lga_key)),
totals AS (
  SELECT lga, CAST(sum(n) FILTER (origin = 'current') AS BIGINT) AS current_students,
    CAST(sum(n) FILTER (origin = 'dashboard') AS BIGINT) AS dashboard_students,
    CAST(sum(n) FILTER (origin = 'report') AS BIGINT) AS report_students
  FROM found WHERE lga IS NOT NULL GROUP BY lga)
SELECT *, CAST(dashboard_students AS DOUBLE) / nullif(current_students, 0) AS dashboard_inflation,
  CAST(report_students AS DOUBLE) / nullif(current_students, 0) AS report_inflation
FROM totals
"""

MONTHLY_METRICS_MART_SQL = f"""
WITH revenue AS (SELECT lga, year, month_no, total_revenue FROM ({REVENUE_MONTHLY_BY_LGA_SQL}) WHERE year IS NOT NULL),
periods AS (SELECT DISTINCT year, month_no FROM revenue),
schools AS (SELECT lga, year, sum(enrollment_total) AS enrollment_total, sum(teachers_total) AS teachers_total
            FROM ({CURRENT_RETURNS_SQL}) GROUP BY lga, year),
facilities AS (SELECT lga, year, sum(doctors) AS doctors, sum(nurses) AS nurses
               FROM ({HEALTH_STAGING_SQL}) GROUP BY lga, year),
keys AS (SELECT lga, year, month_no FROM revenue
         UNION SELECT lga, year, month_no FROM schools JOIN periods USING (year)
         UNION SELECT lga, year, month_no FROM facilities JOIN periods USING (year))
SELECT lga AS lga_name, format('{{:04d}}-{{:02d}}', year, month_no) AS year_month, year, month_no,
  CAST(enrollment_total AS BIGINT) AS enrollment_total, CAST(teachers_total AS BIGINT) AS teachers_total,
  CAST(doctors AS BIGINT) AS doctors, CAST(nurses AS BIGINT) AS nurses, CAST(total_revenue AS BIGINT) AS total_revenue
FROM keys LEFT JOIN schools USING (lga, year) LEFT JOIN facilities USING (lga, year)
  LEFT JOIN revenue USING (lga, year, month_no)
WHERE lga IS NOT NULL
"""
