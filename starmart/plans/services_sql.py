"""Reference SQL (DuckDB) for the health, revenue and scorecard queries."""

from __future__ import annotations

from starmart.plans.returns_sql import CURRENT_RETURNS_SQL
from starmart.plans.sql_forms import MONTHS, canonical_sql, month_number_sql, strip_sql, title_sql

HEALTH_STAGING_SQL = f"""
SELECT *, CAST(coalesce(doctors, 0) + coalesce(nurses, 0) AS BIGINT) AS health_staff
FROM (SELECT DISTINCT {title_sql(strip_sql('lga'))} AS lga, {strip_sql('facility_name')} AS facility_name,
        CASE lower({strip_sql('facility_type')}) WHEN 'hospital' THEN 'Hospital' WHEN 'phc' THEN 'PHC'
          WHEN 'clinic' THEN 'Clinic' ELSE {strip_sql('facility_type')} END AS facility_type,
        {strip_sql('ownership')} AS ownership, doctors, nurses, bed_capacity, year
      FROM health_raw) d
"""

_MONTH_LIST = "[" + ", ".join(f"'{m.capitalize()}'" for m in MONTHS) + "]"

REVENUE_STAGING_SQL = f"""
SELECT DISTINCT lga, year, {_MONTH_LIST}[month_no] AS month, month_no, igr_collected, federal_allocation,
  total_revenue, total_revenue = igr_collected + federal_allocation AS total_matches
FROM (SELECT {canonical_sql('lga')} AS lga, year, CAST({month_number_sql('month')} AS INTEGER) AS month_no,
        igr_collected, federal_allocation, total_revenue FROM revenue_raw) t
WHERE lga IS NOT NULL AND month_no IS NOT NULL
"""

INVALID_REVENUE_ROWS_SQL = f"""
SELECT * FROM (
  SELECT lga, month, igr_collected, federal_allocation, total_revenue, year, list_filter([
    CASE WHEN {canonical_sql('lga')} IS NULL THEN 'null_lga' END,
    CASE WHEN {month_number_sql('month')} IS NULL THEN 'bad_month' END,
    CASE WHEN igr_collected IS NULL OR federal_allocation IS NULL OR total_revenue IS NULL THEN 'null_amount' END,
    CASE WHEN total_revenue <> igr_collected + federal_allocation THEN 'total_mismatch' END,
    CASE WHEN igr_collected < 0 OR federal_allocation < 0 OR total_revenue < 0 THEN 'negative' END],
    lambda x: x IS NOT NULL) AS rules
  FROM revenue_raw) r
WHERE len(rules) > 0
"""

HEALTH_CAPACITY_BY_LGA_SQL = f"""
WITH h AS ({HEALTH_STAGING_SQL})
SELECT lga, year, count(*) AS facilities, count(*) FILTER (WHERE facility_type = 'Hospital') AS hospitals,
  count(*) FILTER (WHERE facility_type = 'PHC') AS phcs, count(*) FILTER (WHERE facility_type = 'Clinic') AS clinics,
  CAST(sum(doctors) AS BIGINT) AS doctors, CAST(sum(nurses) AS BIGINT) AS nurses,
  CAST(sum(bed_capacity) AS BIGINT) AS beds, CAST(sum(health_staff) AS BIGINT) AS health_staff,
  sum(bed_capacity)::DOUBLE / count(*)::DOUBLE AS beds_per_facility
FROM h WHERE lga IS NOT NULL AND year IS NOT NULL GROUP BY lga, year
"""

REVENUE_MONTHLY_BY_LGA_SQL = f"""
WITH r AS ({REVENUE_STAGING_SQL})
SELECT lga, year, month_no, any_value(month) AS month, count(*) AS rows,
  CAST(sum(igr_collected) AS BIGINT) AS igr_collected, CAST(sum(federal_allocation) AS BIGINT) AS federal_allocation,
  CAST(sum(total_revenue) AS BIGINT) AS total_revenue, count(*) > 1 AS revised
FROM r GROUP BY lga, year, month_no
"""

REVENUE_YTD_BY_LGA_SQL = f"""
WITH m AS ({REVENUE_MONTHLY_BY_LGA_SQL})
SELECT lga, year, month_no, total_revenue,
  CAST(sum(total_revenue) OVER w AS BIGINT) AS ytd_total, count(*) OVER w AS months_reported_ytd
FROM m WINDOW w AS (PARTITION BY lga, year ORDER BY month_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

IGR_SHARE_BY_LGA_SQL = f"""
WITH r AS ({REVENUE_STAGING_SQL}),
a AS (SELECT lga, year,
        sum(igr_collected) FILTER (WHERE igr_collected IS NOT NULL AND total_revenue IS NOT NULL) AS igr,
        sum(total_revenue) FILTER (WHERE igr_collected IS NOT NULL AND total_revenue IS NOT NULL) AS total,
        count(DISTINCT month_no) AS months
      FROM r GROUP BY lga, year)
SELECT lga, year, CASE WHEN total <> 0 THEN 100.0 * (igr::DOUBLE / total::DOUBLE) END AS igr_share_pct,
  CAST(months AS BIGINT) AS months_reported, CAST(12 - months AS BIGINT) AS months_missing
FROM a
"""

STAFF_VS_REVENUE_BY_LGA_SQL = f"""
WITH h AS ({HEALTH_STAGING_SQL}), r AS ({REVENUE_STAGING_SQL}),
s AS (SELECT lga, CAST(sum(health_staff) AS BIGINT) AS health_staff FROM h WHERE year = 2024 AND lga IS NOT NULL
      GROUP BY lga),
m AS (SELECT lga, sum(total_revenue) / 1e9 AS revenue_billions FROM r WHERE year = 2024 GROUP BY lga)
SELECT s.lga, health_staff, revenue_billions,
  CASE WHEN revenue_billions <> 0 THEN health_staff::DOUBLE / revenue_billions END AS staff_per_billion
FROM s JOIN m USING (lga) ORDER BY health_staff, lga
"""

LGA_SCORECARD_SQL = f"""
WITH c AS ({CURRENT_RETURNS_SQL}), h AS ({HEALTH_STAGING_SQL}), r AS ({REVENUE_STAGING_SQL}),
e AS (SELECT lga, count(*) AS schools, CAST(sum(enrollment_total) AS BIGINT) AS pupils,
        CAST(sum(teachers_total) AS BIGINT) AS teachers FROM c WHERE year = 2024 AND lga IS NOT NULL GROUP BY lga),
f AS (SELECT lga, count(*) AS facilities, CAST(sum(doctors) AS BIGINT) AS doctors,
        CAST(sum(nurses) AS BIGINT) AS nurses, CAST(sum(bed_capacity) AS BIGINT) AS beds
      FROM h WHERE year = 2024 AND lga IS NOT NULL GROUP BY lga),
m AS (SELECT lga, CAST(sum(total_revenue) AS BIGINT) AS total_revenue, CAST(sum(igr_collected) AS BIGINT)
        AS igr_collected FROM r WHERE year = 2024 GROUP BY lga),
l AS (SELECT lga FROM e UNION SELECT lga FROM f UNION SELECT lga FROM m)
SELECT l.lga, CAST(2024 AS BIGINT) AS year, coalesce(schools, 0) AS schools, pupils, teachers,
  coalesce(facilities, 0) AS facilities, doctors, nurses, beds, total_revenue, igr_collected,
  CASE WHEN teachers <> 0 THEN pupils::DOUBLE / teachers::DOUBLE END AS pupils_per_teacher,
  CASE WHEN pupils <> 0 THEN total_revenue::DOUBLE / pupils::DOUBLE END AS revenue_per_pupil
FROM l LEFT JOIN e USING (lga) LEFT JOIN f USING (lga) LEFT JOIN m USING (lga)
"""

CONFLICTING_HEALTH_RETURNS_SQL = f"""
WITH h AS ({HEALTH_STAGING_SQL})
SELECT lga, facility_name, year,
  count(DISTINCT (facility_type, ownership, doctors, nurses, bed_capacity)) AS versions, count(*) AS rows
FROM h WHERE lga IS NOT NULL AND facility_name IS NOT NULL AND year IS NOT NULL
GROUP BY lga, facility_name, year HAVING count(DISTINCT (facility_type, ownership, doctors, nurses, bed_capacity)) > 1
"""
