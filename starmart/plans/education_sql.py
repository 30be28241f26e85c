"""Reference SQL (DuckDB) for the education mart and dashboard queries.

Each constant states, over the landing tables registered as views, what the query of
the same name returns; tests compare the Spark jobs with it.
"""

from __future__ import annotations

from starmart.plans.sql_forms import round2_sql, strip_sql, title_sql, zero_to_one_sql

# Staged school returns: exact landing repeats dropped, text tidied, KPIs added.
STAGED_RETURNS_SQL = f"""
SELECT {title_sql(strip_sql('lga'))} AS lga, {strip_sql('school_name')} AS school_name,
  {strip_sql('school_type')} AS school_type, {strip_sql('ownership')} AS ownership,
  enrollment_total, enrollment_male, enrollment_female, teachers_total, teachers_male,
  teachers_female, classrooms, year, source_file, loaded_at,
  {round2_sql(f"enrollment_total::DOUBLE / {zero_to_one_sql('teachers_total')}")} AS student_teacher_ratio,
  {round2_sql(f"enrollment_female::DOUBLE / {zero_to_one_sql('enrollment_total')} * 100")} AS female_enrollment_pct,
  {round2_sql(f"teachers_female::DOUBLE / {zero_to_one_sql('teachers_total')} * 100")} AS female_teacher_pct
FROM (SELECT DISTINCT lga, school_name, school_type, ownership, enrollment_total, enrollment_male,
        enrollment_female, teachers_total, teachers_male, teachers_female, classrooms, year,
        source_file, loaded_at FROM education_raw) d
"""

EDUCATION_STAGING_SQL = STAGED_RETURNS_SQL

# LGA dimension: distinct tidied names, keyed in code-point order, NULL last.
EDUCATION_LGA_DIMENSION_SQL = f"""
WITH s AS ({STAGED_RETURNS_SQL})
SELECT CAST(row_number() OVER (ORDER BY lga_name COLLATE "C" ASC NULLS LAST) AS BIGINT) AS lga_key, lga_name
FROM (SELECT DISTINCT lga AS lga_name FROM s) n
"""

# School dimension: distinct (name, type, ownership, LGA), keyed in LGA-then-name order.
SCHOOL_DIMENSION_SQL = f"""
WITH s AS ({STAGED_RETURNS_SQL})
SELECT CAST(row_number() OVER (ORDER BY lga_name COLLATE "C" NULLS LAST, school_name COLLATE "C" NULLS LAST,
          school_type COLLATE "C" NULLS LAST, ownership COLLATE "C" NULLS LAST) AS BIGINT) AS school_key,
  school_name, school_type, ownership, lga_name
FROM (SELECT DISTINCT school_name, school_type, ownership, lga AS lga_name FROM s) n
"""

# Education fact for 2024: staged rows with keys, the school matched on name alone.
EDUCATION_FACT_SQL = f"""
WITH s AS ({STAGED_RETURNS_SQL}),
l AS ({EDUCATION_LGA_DIMENSION_SQL.replace(STAGED_RETURNS_SQL, 'SELECT * FROM s').strip()}),
sc AS ({SCHOOL_DIMENSION_SQL.replace(STAGED_RETURNS_SQL, 'SELECT * FROM s').strip()})
SELECT sc.school_key, l.lga_key, CAST(1 AS BIGINT) AS date_key,
  s.enrollment_total, s.enrollment_male, s.enrollment_female, s.female_enrollment_pct,
  s.teachers_total, s.teachers_male, s.teachers_female, s.female_teacher_pct,
  s.classrooms, s.student_teacher_ratio
FROM s JOIN sc ON s.school_name IS NOT DISTINCT FROM sc.school_name
  JOIN l ON s.lga IS NOT DISTINCT FROM l.lga_name
WHERE s.year = 2024
"""

# The flattened star: one row per fact row with names back in place.
SCHOOL_VIEW_SQL = f"""
WITH s AS ({STAGED_RETURNS_SQL})
SELECT s.lga AS lga_name, sc.school_name, sc.school_type, sc.ownership,
  s.enrollment_total, s.enrollment_male, s.enrollment_female, s.female_enrollment_pct,
  s.teachers_total, s.student_teacher_ratio, s.classrooms
FROM s JOIN (SELECT DISTINCT school_name, school_type, ownership, lga AS lga_name FROM s) sc
  ON s.school_name IS NOT DISTINCT FROM sc.school_name
WHERE s.year = 2024
"""

HEADLINE_KPIS_SQL = f"""
WITH v AS ({SCHOOL_VIEW_SQL}),
a AS (
  SELECT count(*) AS n, sum(enrollment_total) AS pupils,
    sum(CAST(round(student_teacher_ratio * 100) AS BIGINT)) AS rh, count(student_teacher_ratio) AS rn,
    sum(CAST(round(female_enrollment_pct * 100) AS BIGINT)) AS fh, count(female_enrollment_pct) AS fn
  FROM v)
SELECT CAST(n AS BIGINT) AS total_schools, CAST(coalesce(pupils, 0) AS BIGINT) AS total_students,
  CASE WHEN rn > 0 THEN round_even(rh::DOUBLE / (rn * 10)::DOUBLE, 0) / 10 END AS avg_student_teacher_ratio,
  CASE WHEN fn > 0 THEN printf('%.1f', fh::DOUBLE / (fn * 100)::DOUBLE) || '%' END AS avg_female_enrollment_pct
FROM a
"""

RATIO_BY_LGA_SQL = f"""
WITH v AS ({SCHOOL_VIEW_SQL})
SELECT lga_name,
  CASE WHEN count(student_teacher_ratio) > 0 THEN
    round_even(sum(CAST(round(student_teacher_ratio * 100) AS BIGINT))::DOUBLE
               / count(student_teacher_ratio)::DOUBLE, 0) / 100 END AS student_teacher_ratio
FROM v WHERE lga_name IS NOT NULL AND ownership IN ('Public', 'Private')
GROUP BY lga_name ORDER BY lga_name
"""

OWNERSHIP_SPLIT_SQL = f"""
WITH v AS ({SCHOOL_VIEW_SQL})
SELECT ownership, count(*) AS count
FROM v WHERE lga_name IS NOT NULL AND ownership IN ('Public', 'Private')
GROUP BY ownership ORDER BY count DESC, ownership
"""

SCHOOL_DETAIL_SQL = f"""
WITH v AS ({SCHOOL_VIEW_SQL})
SELECT * FROM v WHERE lga_name IS NOT NULL AND ownership IN ('Public', 'Private')
"""

LGA_FILTER_OPTIONS_SQL = f"""
WITH v AS ({SCHOOL_VIEW_SQL})
SELECT DISTINCT lga_name FROM v WHERE lga_name IS NOT NULL ORDER BY lga_name
"""
