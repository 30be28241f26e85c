"""Reference SQL (DuckDB) for the return-history and planning queries."""

from __future__ import annotations

from starmart.plans.education_sql import STAGED_RETURNS_SQL

# Per school-year key, the distinct staged rows of the latest load.
CURRENT_RETURNS_SQL = f"""
WITH s AS ({STAGED_RETURNS_SQL}),
k AS (SELECT *, max(loaded_at) OVER (PARTITION BY lga, school_name, year) AS latest FROM s
      WHERE lga IS NOT NULL AND school_name IS NOT NULL AND year IS NOT NULL)
SELECT DISTINCT lga, school_name, school_type, ownership, enrollment_total, enrollment_male, enrollment_female,
  teachers_total, teachers_male, teachers_female, classrooms, year, source_file, loaded_at,
  student_teacher_ratio, female_enrollment_pct, female_teacher_pct
FROM k WHERE loaded_at = latest
"""

CURRENT_SCHOOL_RETURNS_SQL = CURRENT_RETURNS_SQL

CONFLICTING_SCHOOL_RETURNS_SQL = f"""
WITH s AS ({STAGED_RETURNS_SQL}),
k AS (SELECT * FROM s WHERE lga IS NOT NULL AND school_name IS NOT NULL AND year IS NOT NULL),
v AS (SELECT lga, school_name, year,
        count(DISTINCT (enrollment_total, enrollment_male, enrollment_female, teachers_total, teachers_male,
                        teachers_female, classrooms)) AS versions,
        count(*) AS rows, count(DISTINCT source_file) AS files,
        min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
      FROM k GROUP BY lga, school_name, year)
SELECT lga, school_name, year, CAST(versions AS BIGINT) AS versions, CAST(rows AS BIGINT) AS rows,
  CAST(files AS BIGINT) AS files, first_loaded_at, last_loaded_at
FROM v WHERE versions > 1
"""

INVALID_SCHOOL_RETURNS_SQL = f"""
WITH s AS ({STAGED_RETURNS_SQL}),
r AS (
  SELECT lga, school_name, year, source_file, loaded_at, list_filter([
    CASE WHEN lga IS NULL OR school_name IS NULL OR year IS NULL THEN 'null_key' END,
    CASE WHEN enrollment_male + enrollment_female <> enrollment_total THEN 'pupils_mismatch' END,
    CASE WHEN teachers_male + teachers_female <> teachers_total THEN 'teachers_mismatch' END,
    CASE WHEN (teachers_total = 0 OR teachers_total IS NULL) AND enrollment_total > 0 THEN 'no_teachers' END,
    CASE WHEN enrollment_total < 0 OR enrollment_male < 0 OR enrollment_female < 0 OR teachers_total < 0
      OR teachers_male < 0 OR teachers_female < 0 OR classrooms < 0 THEN 'negative' END], lambda x: x IS NOT NULL)
    AS rules
  FROM s)
SELECT * FROM r WHERE len(rules) > 0
"""

LATE_RETURN_FILES_SQL = """
WITH f AS (SELECT source_file, max(year) AS year, min(loaded_at) AS loaded_at, count(*) AS rows
           FROM education_raw GROUP BY source_file),
d AS (SELECT *, make_timestamptz(year + 1, 4, 1, 0, 0, 0, 'UTC') AS due FROM f WHERE year IS NOT NULL)
SELECT source_file, year, loaded_at,
  CAST(floor((epoch_us(loaded_at) - epoch_us(due)) / 86400000000) AS BIGINT) AS days_late,
  CAST(rows AS BIGINT) AS rows
FROM d WHERE loaded_at >= due
"""

LANDING_LOAD_AUDIT_SQL = """
WITH r AS (SELECT source_file, min(loaded_at) AS loaded_at, count(*) AS row_count, min(year) AS min_year,
             max(year) AS max_year FROM education_raw GROUP BY source_file),
d AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM education_raw) x GROUP BY source_file)
SELECT r.source_file, loaded_at, CAST(row_count AS BIGINT) AS row_count, CAST(distinct_rows AS BIGINT) AS distinct_rows,
  CAST(row_count - distinct_rows AS BIGINT) AS duplicate_rows, min_year, max_year,
  contains(r.source_file, '/correction_') AS is_correction
FROM r JOIN d USING (source_file)
"""

SCHOOL_YEAR_GAPS_SQL = f"""
WITH s AS ({STAGED_RETURNS_SQL}),
y AS (SELECT DISTINCT lga, school_name, school_type, ownership, year FROM s
      WHERE lga IS NOT NULL AND school_name IS NOT NULL AND year IS NOT NULL),
g AS (SELECT lga, school_name, school_type, ownership, min(year) AS first_year, max(year) AS last_year,
        count(*) AS years_reported, list(year) AS yrs FROM y GROUP BY ALL)
SELECT lga, school_name, school_type, ownership, first_year, last_year, CAST(years_reported AS BIGINT) AS years_reported,
  list_sort(list_filter(range(first_year + 1, last_year), lambda v: NOT list_contains(yrs, v))) AS missing_years
FROM g WHERE last_year - first_year + 1 > years_reported
"""

SCHOOL_DIMENSION_HISTORY_SQL = f"""
WITH c AS ({CURRENT_RETURNS_SQL}),
p AS (SELECT lga, school_name, year,
        arg_min((school_type, ownership), (school_type IS NULL, school_type COLLATE "C", ownership IS NULL,
                                             ownership COLLATE "C")) AS pr
      FROM c GROUP BY lga, school_name, year),
f AS (SELECT *, CASE WHEN lag(pr) OVER w IS NULL OR lag(pr) OVER w IS DISTINCT FROM pr THEN 1 ELSE 0 END AS nv,
        max(year) OVER (PARTITION BY lga, school_name) AS last_year
      FROM p WINDOW w AS (PARTITION BY lga, school_name ORDER BY year)),
v AS (SELECT *, sum(nv) OVER (PARTITION BY lga, school_name ORDER BY year) AS ver FROM f)
SELECT lga, school_name, min(year) AS valid_from_year, any_value(pr)[1] AS school_type,
  any_value(pr)[2] AS ownership, max(year) AS valid_to_year, max(year) = any_value(last_year) AS is_current
FROM v GROUP BY lga, school_name, ver
"""

_CURRENT = f"WITH c AS ({CURRENT_RETURNS_SQL})"

EDUCATION_LGA_YEAR_SUMMARY_SQL = _CURRENT + """,
a AS (SELECT lga, year, count(*) AS schools, sum(enrollment_total) AS pupils,
        sum(enrollment_female) AS female_pupils, sum(teachers_total) AS teachers,
        sum(teachers_female) AS female_teachers, sum(classrooms) AS classrooms,
        sum(enrollment_total) FILTER (WHERE enrollment_total IS NOT NULL AND teachers_total IS NOT NULL) AS p,
        sum(teachers_total) FILTER (WHERE enrollment_total IS NOT NULL AND teachers_total IS NOT NULL) AS t,
        sum(enrollment_female) FILTER (WHERE enrollment_female IS NOT NULL AND enrollment_total IS NOT NULL) AS fp,
        sum(enrollment_total) FILTER (WHERE enrollment_female IS NOT NULL AND enrollment_total IS NOT NULL) AS fpt,
        sum(teachers_female) FILTER (WHERE teachers_female IS NOT NULL AND teachers_total IS NOT NULL) AS ft,
        sum(teachers_total) FILTER (WHERE teachers_female IS NOT NULL AND teachers_total IS NOT NULL) AS ftt
      FROM c WHERE lga IS NOT NULL AND year IS NOT NULL GROUP BY lga, year)
SELECT lga, year, CAST(schools AS BIGINT) AS schools, CAST(pupils AS BIGINT) AS pupils,
  CAST(female_pupils AS BIGINT) AS female_pupils, CAST(teachers AS BIGINT) AS teachers,
  CAST(female_teachers AS BIGINT) AS female_teachers, CAST(classrooms AS BIGINT) AS classrooms,
  CASE WHEN t <> 0 THEN p::DOUBLE / t::DOUBLE END AS pupil_teacher_ratio,
  CASE WHEN fpt <> 0 THEN 100.0 * (fp::DOUBLE / fpt::DOUBLE) END AS female_pupil_pct,
  CASE WHEN ftt <> 0 THEN 100.0 * (ft::DOUBLE / ftt::DOUBLE) END AS female_teacher_pct
FROM a
"""

EDUCATION_TYPE_OWNERSHIP_BREAKDOWN_SQL = _CURRENT + """,
g AS (SELECT lga, year, school_type, ownership, count(*) AS schools, sum(enrollment_total) AS pupils,
        sum(teachers_total) AS teachers, sum(classrooms) AS classrooms
      FROM c WHERE lga IS NOT NULL AND year IS NOT NULL GROUP BY ALL)
SELECT lga, year, school_type, ownership, CAST(schools AS BIGINT) AS schools, CAST(pupils AS BIGINT) AS pupils,
  CAST(teachers AS BIGINT) AS teachers, CAST(classrooms AS BIGINT) AS classrooms,
  CASE WHEN sum(pupils) OVER (PARTITION BY lga, year) <> 0
    THEN 100.0 * (pupils::DOUBLE / (sum(pupils) OVER (PARTITION BY lga, year))::DOUBLE) END AS share_of_lga_pupils
FROM g
"""

GENDER_PARITY_BY_LGA_SQL = _CURRENT + """,
a AS (SELECT lga, year,
        sum(enrollment_female) FILTER (WHERE enrollment_female IS NOT NULL AND enrollment_male IS NOT NULL) AS f,
        sum(enrollment_male) FILTER (WHERE enrollment_female IS NOT NULL AND enrollment_male IS NOT NULL) AS m,
        sum(teachers_female) FILTER (WHERE teachers_female IS NOT NULL AND teachers_male IS NOT NULL) AS tf,
        sum(teachers_male) FILTER (WHERE teachers_female IS NOT NULL AND teachers_male IS NOT NULL) AS tm,
        count(*) FILTER (WHERE enrollment_total > 0 AND (enrollment_male = 0 OR enrollment_female = 0)) AS single
      FROM c WHERE lga IS NOT NULL AND year IS NOT NULL GROUP BY lga, year)
SELECT lga, year, CASE WHEN m <> 0 THEN f::DOUBLE / m::DOUBLE END AS pupil_parity_index,
  CASE WHEN tm <> 0 THEN tf::DOUBLE / tm::DOUBLE END AS teacher_parity_index,
  CAST(single AS BIGINT) AS single_sex_schools
FROM a
"""

LGA_RATIO_RANK_SQL = f"""
WITH s AS ({EDUCATION_LGA_YEAR_SUMMARY_SQL})
SELECT year, lga, pupil_teacher_ratio,
  CAST(rank() OVER (PARTITION BY year ORDER BY pupil_teacher_ratio DESC) AS INTEGER) AS rank
FROM s WHERE pupil_teacher_ratio IS NOT NULL
"""

TOP_SCHOOLS_PER_LGA_SQL = _CURRENT + """,
r AS (SELECT lga, year, CAST(row_number() OVER (PARTITION BY lga, year ORDER BY enrollment_total DESC,
          school_name COLLATE "C" NULLS LAST, school_type COLLATE "C" NULLS LAST,
          ownership COLLATE "C" NULLS LAST) AS INTEGER) AS position, school_name, enrollment_total
      FROM c WHERE lga IS NOT NULL AND year IS NOT NULL AND enrollment_total IS NOT NULL)
SELECT * FROM r WHERE position <= 3
"""

TEACHER_SHORTAGE_SCHOOLS_SQL = _CURRENT + """
SELECT lga, school_name, school_type, ownership, year, enrollment_total, teachers_total, student_teacher_ratio
FROM c WHERE student_teacher_ratio > 40
"""

CLASSROOM_CROWDING_SQL = _CURRENT + """,
a AS (SELECT lga, year,
        sum(enrollment_total) FILTER (WHERE enrollment_total IS NOT NULL AND classrooms IS NOT NULL) AS p,
        sum(classrooms) FILTER (WHERE enrollment_total IS NOT NULL AND classrooms IS NOT NULL) AS r,
        count(*) FILTER (WHERE classrooms > 0 AND enrollment_total::DOUBLE / classrooms::DOUBLE > 50) AS crowded,
        count(*) FILTER (WHERE classrooms = 0 OR classrooms IS NULL) AS no_rooms
      FROM c WHERE lga IS NOT NULL AND year IS NOT NULL GROUP BY lga, year)
SELECT lga, year, CASE WHEN r <> 0 THEN p::DOUBLE / r::DOUBLE END AS pupils_per_classroom,
  CAST(crowded AS BIGINT) AS crowded_schools, CAST(no_rooms AS BIGINT) AS schools_without_rooms
FROM a
"""

_PUPILS = _CURRENT + """,
py AS (SELECT lga, school_name, school_type, ownership, year, CAST(sum(enrollment_total) AS BIGINT) AS pupils
       FROM c WHERE lga IS NOT NULL AND school_name IS NOT NULL AND year IS NOT NULL GROUP BY ALL)
"""

ENROLMENT_GROWTH_BY_SCHOOL_SQL = _PUPILS + """,
l AS (SELECT *, lag(year) OVER w AS prev_year, lag(pupils) OVER w AS prev_pupils FROM py
      WINDOW w AS (PARTITION BY lga, school_name, school_type, ownership ORDER BY year))
SELECT lga, school_name, school_type, ownership, year, prev_year, pupils, prev_pupils,
  pupils - prev_pupils AS change,
  CASE WHEN prev_pupils <> 0 THEN 100.0 * ((pupils - prev_pupils)::DOUBLE / prev_pupils::DOUBLE) END AS pct_change
FROM l WHERE prev_year IS NOT NULL
"""

# Ordinary least squares from exact integer sums, years counted from 2000.
ENROLMENT_TREND_BY_SCHOOL_SQL = _PUPILS + """,
s AS (SELECT lga, school_name, school_type, ownership, count(*) AS n,
        CAST(sum(year - 2000) AS BIGINT) AS sx, CAST(sum(pupils) AS BIGINT) AS sy,
        CAST(sum((year - 2000) * (year - 2000)) AS BIGINT) AS sxx,
        CAST(sum((year - 2000) * pupils) AS BIGINT) AS sxy,
        CAST(CAST(sum(pupils * pupils) AS BIGINT) AS DOUBLE) AS syy_d, max(year) AS last_year
      FROM py WHERE pupils IS NOT NULL GROUP BY ALL HAVING count(*) >= 3),
d AS (SELECT *, CAST(n * sxx - sx * sx AS DOUBLE) AS dxx, CAST(n * sxy - sx * sy AS DOUBLE) AS dxy,
        n::DOUBLE * syy_d - sy::DOUBLE * sy::DOUBLE AS dyy FROM s)
SELECT lga, school_name, school_type, ownership, CAST(n AS BIGINT) AS years, dxy / dxx AS slope,
  sy::DOUBLE / n::DOUBLE + (dxy / dxx) * ((last_year + 1 - 2000)::DOUBLE - sx::DOUBLE / n::DOUBLE) AS projected_next,
  CASE WHEN dyy <> 0 THEN (dxy * dxy) / (dxx * dyy) END AS r_squared
FROM d
"""

RATIO_QUANTILES_BY_LGA_SQL = _CURRENT + """,
v AS (SELECT lga, student_teacher_ratio AS x,
        row_number() OVER (PARTITION BY lga ORDER BY student_teacher_ratio) AS rk,
        count(*) OVER (PARTITION BY lga) AS n
      FROM c WHERE lga IS NOT NULL AND year = 2024 AND student_teacher_ratio IS NOT NULL)
SELECT lga, CAST(any_value(n) AS BIGINT) AS n,
  min(x) FILTER (WHERE rk >= (n + 1) // 2) AS median_ratio,
  min(x) FILTER (WHERE rk >= (9 * n + 9) // 10) AS p90_ratio,
  min(x) AS min_ratio, max(x) AS max_ratio
FROM v GROUP BY lga
"""

LGA_ENROLMENT_CHANGE_SQL = f"""
WITH s AS ({EDUCATION_LGA_YEAR_SUMMARY_SQL})
SELECT s.lga, s.year, s.pupils, p.pupils AS prev_pupils,
  CASE WHEN p.pupils <> 0 THEN 100.0 * ((s.pupils - p.pupils)::DOUBLE / p.pupils::DOUBLE) END AS pupils_change_pct,
  s.teachers, p.teachers AS prev_teachers,
  CASE WHEN p.teachers <> 0 THEN 100.0 * ((s.teachers - p.teachers)::DOUBLE / p.teachers::DOUBLE) END
    AS teachers_change_pct
FROM s JOIN s p ON s.lga = p.lga AND s.year = p.year + 1
"""

SCHOOL_TYPE_PIVOT_BY_LGA_SQL = _CURRENT + """
SELECT lga, year,
  count(*) FILTER (WHERE school_type = 'Primary') AS "primary",
  count(*) FILTER (WHERE school_type = 'Junior Secondary') AS junior_secondary,
  count(*) FILTER (WHERE school_type = 'Senior Secondary') AS senior_secondary,
  count(*) FILTER (WHERE school_type IS NULL OR school_type NOT IN ('Primary', 'Junior Secondary', 'Senior Secondary'))
    AS other_type
FROM c WHERE lga IS NOT NULL AND year IS NOT NULL GROUP BY lga, year
"""

FANOUT_SCHOOL_NAMES_SQL = f"""
WITH s AS ({STAGED_RETURNS_SQL}),
d AS (SELECT DISTINCT school_name, school_type, ownership, lga AS lga_name FROM s),
g AS (SELECT school_name, count(*) AS dim_rows, count(DISTINCT lga_name) AS lgas FROM d GROUP BY school_name
      HAVING count(*) > 1),
c AS (SELECT school_name, count(*) AS staged_rows FROM s GROUP BY school_name)
SELECT g.school_name, dim_rows, lgas, coalesce(staged_rows, 0) AS staged_rows,
  coalesce(staged_rows, 0) * (dim_rows - 1) AS extra_fact_rows
FROM g LEFT JOIN c ON g.school_name IS NOT DISTINCT FROM c.school_name
"""

TEACHER_GAP_BY_LGA_SQL = _CURRENT + """,
a AS (SELECT lga, year,
        CAST(sum(enrollment_total) FILTER (WHERE enrollment_total IS NOT NULL AND teachers_total IS NOT NULL)
             AS BIGINT) AS pupils,
        CAST(sum(teachers_total) FILTER (WHERE enrollment_total IS NOT NULL AND teachers_total IS NOT NULL)
             AS BIGINT) AS teachers,
        count(*) FILTER (WHERE student_teacher_ratio > 40) AS schools_over
      FROM c WHERE lga IS NOT NULL AND year IS NOT NULL GROUP BY lga, year)
SELECT lga, year, pupils, teachers, CAST(ceil(pupils / 40) AS BIGINT) AS teachers_needed,
  CAST(greatest(CAST(ceil(pupils / 40) AS BIGINT) - teachers, 0) AS BIGINT) AS teacher_gap, schools_over
FROM a
"""

# The summary of the returns current at each snapshot.
_STANDING = f"""
WITH s AS ({STAGED_RETURNS_SQL}),
snapshots AS (SELECT make_timestamptz(y, 7, 1, 0, 0, 0, 'UTC') AS snapshot FROM range(2019, 2027) AS t(y)),
k AS (SELECT snapshot, s.*, max(loaded_at) OVER (PARTITION BY snapshot, lga, school_name, year) AS latest
      FROM s JOIN snapshots ON loaded_at < snapshot
      WHERE lga IS NOT NULL AND school_name IS NOT NULL AND year IS NOT NULL),
c AS (SELECT DISTINCT * FROM k WHERE loaded_at = latest),
a AS (SELECT snapshot, lga, year, count(*) AS schools, sum(enrollment_total) AS pupils, sum(teachers_total) AS teachers,
        sum(enrollment_total) FILTER (WHERE teachers_total IS NOT NULL) AS p,
        sum(teachers_total) FILTER (WHERE enrollment_total IS NOT NULL) AS t
      FROM c GROUP BY snapshot, lga, year)
"""

RESTATED_LGA_FIGURES_SQL = _STANDING + """
SELECT a.snapshot, a.lga, a.year, a.schools, CAST(a.pupils AS BIGINT) AS pupils, CAST(a.teachers AS BIGINT) AS teachers,
  CASE WHEN a.t <> 0 THEN a.p::DOUBLE / a.t::DOUBLE END AS pupil_teacher_ratio,
  CAST(a.pupils - b.pupils AS BIGINT) AS pupils_restated
FROM a LEFT JOIN a AS b ON b.lga = a.lga AND b.year = a.year AND b.snapshot = a.snapshot - INTERVAL 1 YEAR
"""

VERSIONED_EDUCATION_MART_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (ORDER BY lga, school_name, valid_from_year) AS school_key
           FROM ({SCHOOL_DIMENSION_HISTORY_SQL}))
SELECT v.school_key, c.lga, c.school_name, c.year, v.valid_from_year, v.school_type, v.ownership,
  c.enrollment_total, c.teachers_total, c.classrooms, c.student_teacher_ratio, c.female_enrollment_pct, c.female_teacher_pct
FROM ({CURRENT_RETURNS_SQL}) c JOIN v
  ON v.lga = c.lga AND v.school_name = c.school_name AND c.year BETWEEN v.valid_from_year AND v.valid_to_year
"""

_WITHDRAWN = "source_file LIKE 'returns/2023/%' AND contains(source_file, '/correction_')"
_FIGURES = """SELECT lga, school_name, year, count(*) AS n, CAST(sum(enrollment_total) AS BIGINT) AS pupils,
  CAST(sum(teachers_total) AS BIGINT) AS teachers, bool_or({chosen}) AS changed FROM ({current}) GROUP BY lga, school_name, year"""

WITHDRAW_LANDED_FILES_SQL = f"""
WITH b AS ({_FIGURES.format(chosen=_WITHDRAWN, current=CURRENT_RETURNS_SQL)}),
a AS ({_FIGURES.format(chosen="false", current=CURRENT_RETURNS_SQL.replace(
    "FROM s", f"FROM (SELECT * FROM s WHERE source_file IS NULL OR NOT ({_WITHDRAWN}))"))})
SELECT b.lga, b.school_name, b.year, b.n AS rows_before, coalesce(a.n, 0) AS rows_after, b.pupils AS pupils_before,
  a.pupils AS pupils_after, b.teachers AS teachers_before, a.teachers AS teachers_after
FROM b LEFT JOIN a USING (lga, school_name, year) WHERE b.changed
"""
