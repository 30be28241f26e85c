"""Reference SQL (DuckDB) for the metrics mart and its reports.

The fact is stated literally, as the three-way join on the LGA name numbered by a
window over all its columns; the Spark job reaches the same rows without that sort.
"""

from __future__ import annotations

from starmart.plans.sql_forms import canonical_sql

CONFORMED_LGA_DIMENSION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lga_name COLLATE "C") AS BIGINT) AS lga_key, lga_name
FROM (SELECT lga AS lga_name FROM education_raw UNION SELECT lga FROM health_raw
      UNION SELECT lga FROM revenue_raw) n
WHERE lga_name IS NOT NULL AND length(lga_name) <= 50
"""

METRICS_FACT_SQL = f"""
WITH l AS ({CONFORMED_LGA_DIMENSION_SQL}),
j AS (
  SELECT l.lga_key, CAST(1 AS BIGINT) AS date_key, CAST(e.enrollment_total AS INTEGER) AS enrollment_total,
    CAST(e.teachers_total AS INTEGER) AS teachers_total, CAST(h.doctors AS INTEGER) AS doctors,
    CAST(h.nurses AS INTEGER) AS nurses, r.total_revenue
  FROM education_raw e JOIN l ON e.lga = l.lga_name JOIN health_raw h ON e.lga = h.lga
    JOIN revenue_raw r ON e.lga = r.lga)
SELECT CAST(row_number() OVER (ORDER BY lga_key, date_key, enrollment_total NULLS FIRST,
    teachers_total NULLS FIRST, doctors NULLS FIRST, nurses NULLS FIRST, total_revenue NULLS FIRST) AS BIGINT)
    AS fact_id, *
FROM j
"""

_FACT_WITH_NAMES = f"""
WITH l AS ({CONFORMED_LGA_DIMENSION_SQL}),
f AS (
  SELECT l.lga_name, CAST(e.enrollment_total AS INTEGER) AS enrollment_total,
    CAST(e.teachers_total AS INTEGER) AS teachers_total, CAST(h.doctors AS INTEGER) AS doctors,
    CAST(h.nurses AS INTEGER) AS nurses, r.total_revenue
  FROM education_raw e JOIN l ON e.lga = l.lga_name JOIN health_raw h ON e.lga = h.lga
    JOIN revenue_raw r ON e.lga = r.lga)
"""

REPORT_TOP_LGAS_SQL = _FACT_WITH_NAMES + """
SELECT lga_name, CAST(sum(enrollment_total) AS BIGINT) AS total_students
FROM f GROUP BY lga_name
ORDER BY total_students DESC NULLS FIRST, lga_name COLLATE "C" LIMIT 5
"""

REPORT_PUPIL_TEACHER_SQL = _FACT_WITH_NAMES + """
SELECT lga_name,
  CAST(round(CAST(avg(enrollment_total::DOUBLE / NULLIF(teachers_total, 0)) AS DECIMAL(28, 10)), 1) AS DOUBLE)
    AS pupil_teacher_ratio
FROM f GROUP BY lga_name
ORDER BY pupil_teacher_ratio DESC NULLS FIRST, lga_name COLLATE "C"
"""

REPORT_STAFF_REVENUE_SQL = _FACT_WITH_NAMES + """
SELECT lga_name, CAST(coalesce(doctors, 0) + coalesce(nurses, 0) AS INTEGER) AS health_staff,
  total_revenue / 1e9 AS revenue_billions
FROM f
"""

METRICS_ORPHAN_KEYS_SQL = """
SELECT CAST(NULL AS BIGINT) AS fact_id, CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS BIGINT) AS key_value
WHERE false
"""

METRICS_KEY_VIOLATIONS_SQL = """
SELECT 'education_raw' AS table_name, 'null_lga' AS rule, CAST(NULL AS VARCHAR) AS value, count(*) AS rows
FROM education_raw WHERE lga IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'health_raw', 'null_lga', NULL, count(*) FROM health_raw WHERE lga IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'revenue_raw', 'null_lga', NULL, count(*) FROM revenue_raw WHERE lga IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'education_raw', 'too_long', lga, count(*) FROM education_raw WHERE length(lga) > 50 GROUP BY lga
UNION ALL
SELECT 'health_raw', 'too_long', lga, count(*) FROM health_raw WHERE length(lga) > 50 GROUP BY lga
UNION ALL
SELECT 'revenue_raw', 'too_long', lga, count(*) FROM revenue_raw WHERE length(lga) > 50 GROUP BY lga
"""

LGA_DIMENSION_INCREMENTAL_SQL = """
WITH old AS (
  SELECT CAST(row_number() OVER (ORDER BY lga_name COLLATE "C") AS BIGINT) AS lga_key, lga_name
  FROM (SELECT DISTINCT lga AS lga_name FROM education_raw
        WHERE loaded_at < TIMESTAMPTZ '2022-01-01 00:00:00+00' AND lga IS NOT NULL) o),
new AS (
  SELECT lga_name FROM (SELECT lga AS lga_name FROM education_raw UNION SELECT lga FROM health_raw
                        UNION SELECT lga FROM revenue_raw) a
  WHERE lga_name IS NOT NULL AND lga_name NOT IN (SELECT lga_name FROM old))
SELECT * FROM old
UNION ALL
SELECT (SELECT coalesce(max(lga_key), 0) FROM old) + row_number() OVER (ORDER BY lga_name COLLATE "C"), lga_name
FROM new
"""

_SPELLINGS = f"""
WITH c AS (
  SELECT 'education' AS source, lga AS raw_lga, count(*) AS rows FROM education_raw GROUP BY lga
  UNION ALL SELECT 'health', lga, count(*) FROM health_raw GROUP BY lga
  UNION ALL SELECT 'revenue', lga, count(*) FROM revenue_raw GROUP BY lga),
s AS (SELECT source, raw_lga, {canonical_sql('raw_lga')} AS canonical_lga, rows FROM c)
"""

LGA_NAME_STANDARDISATION_SQL = _SPELLINGS + """
SELECT source, raw_lga, canonical_lga, CAST(rows AS BIGINT) AS rows,
  CASE WHEN canonical_lga IS NOT NULL THEN raw_lga = canonical_lga END AS is_canonical
FROM s
"""

LGA_SOURCE_COVERAGE_SQL = _SPELLINGS + """
SELECT canonical_lga AS lga,
  CAST(coalesce(sum(rows) FILTER (WHERE source = 'education'), 0) AS BIGINT) AS education_rows,
  CAST(coalesce(sum(rows) FILTER (WHERE source = 'health'), 0) AS BIGINT) AS health_rows,
  CAST(coalesce(sum(rows) FILTER (WHERE source = 'revenue'), 0) AS BIGINT) AS revenue_rows,
  count(DISTINCT raw_lga) AS raw_spellings,
  coalesce(sum(rows) FILTER (WHERE source = 'education'), 0) > 0
    AND coalesce(sum(rows) FILTER (WHERE source = 'health'), 0) > 0
    AND coalesce(sum(rows) FILTER (WHERE source = 'revenue'), 0) > 0 AS in_all_sources
FROM s WHERE canonical_lga IS NOT NULL GROUP BY canonical_lga
"""
