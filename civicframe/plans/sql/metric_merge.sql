-- metric_merge: reference result in DuckDB SQL over the tables.
WITH m_school_count AS (
SELECT d.district_code, COALESCE(s.n_schools, 0)::BIGINT AS n_schools, COALESCE(s.enrollment, 0)::BIGINT AS enrollment
FROM (SELECT DISTINCT district_code FROM districts) d
LEFT JOIN (SELECT district_code, COUNT(DISTINCT school_id) AS n_schools, SUM(enrollment) AS enrollment FROM schools GROUP BY district_code) s
USING (district_code)
),
m_high_school_count AS (
WITH spans AS (SELECT grade_span, CASE WHEN g_k = 1 THEN 0 WHEN g_1 = 1 THEN 1 WHEN g_2 = 1 THEN 2 WHEN g_3 = 1 THEN 3 WHEN g_4 = 1 THEN 4 WHEN g_5 = 1 THEN 5 WHEN g_6 = 1 THEN 6 WHEN g_7 = 1 THEN 7 WHEN g_8 = 1 THEN 8 WHEN g_9 = 1 THEN 9 WHEN g_10 = 1 THEN 10 WHEN g_11 = 1 THEN 11 WHEN g_12 = 1 THEN 12 END AS lo, CASE WHEN g_12 = 1 THEN 12 WHEN g_11 = 1 THEN 11 WHEN g_10 = 1 THEN 10 WHEN g_9 = 1 THEN 9 WHEN g_8 = 1 THEN 8 WHEN g_7 = 1 THEN 7 WHEN g_6 = 1 THEN 6 WHEN g_5 = 1 THEN 5 WHEN g_4 = 1 THEN 4 WHEN g_3 = 1 THEN 3 WHEN g_2 = 1 THEN 2 WHEN g_1 = 1 THEN 1 WHEN g_k = 1 THEN 0 END AS hi, (g_9 = 1 OR g_10 = 1 OR g_11 = 1 OR g_12 = 1) AS high FROM grade_spans)
SELECT d.district_code, COALESCE(h.n, 0)::BIGINT AS n_high_schools
FROM (SELECT DISTINCT district_code FROM districts) d
LEFT JOIN (SELECT s.district_code, COUNT(DISTINCT s.school_id) AS n FROM schools s JOIN spans p ON trim(s.grade_span) = p.grade_span
           WHERE p.high GROUP BY s.district_code) h USING (district_code)
),
m_district_grade_span AS (
WITH spans AS (SELECT grade_span, CASE WHEN g_k = 1 THEN 0 WHEN g_1 = 1 THEN 1 WHEN g_2 = 1 THEN 2 WHEN g_3 = 1 THEN 3 WHEN g_4 = 1 THEN 4 WHEN g_5 = 1 THEN 5 WHEN g_6 = 1 THEN 6 WHEN g_7 = 1 THEN 7 WHEN g_8 = 1 THEN 8 WHEN g_9 = 1 THEN 9 WHEN g_10 = 1 THEN 10 WHEN g_11 = 1 THEN 11 WHEN g_12 = 1 THEN 12 END AS lo, CASE WHEN g_12 = 1 THEN 12 WHEN g_11 = 1 THEN 11 WHEN g_10 = 1 THEN 10 WHEN g_9 = 1 THEN 9 WHEN g_8 = 1 THEN 8 WHEN g_7 = 1 THEN 7 WHEN g_6 = 1 THEN 6 WHEN g_5 = 1 THEN 5 WHEN g_4 = 1 THEN 4 WHEN g_3 = 1 THEN 3 WHEN g_2 = 1 THEN 2 WHEN g_1 = 1 THEN 1 WHEN g_k = 1 THEN 0 END AS hi, (g_9 = 1 OR g_10 = 1 OR g_11 = 1 OR g_12 = 1) AS high FROM grade_spans),
per AS (SELECT s.district_code, MIN(p.lo) AS lo, MAX(p.hi) AS hi FROM schools s JOIN spans p ON trim(s.grade_span) = p.grade_span GROUP BY s.district_code)
SELECT d.district_code, per.lo::INT AS min_grade, per.hi::INT AS max_grade, CASE WHEN per.lo < 5 AND per.hi = 6 THEN 'K-6' WHEN per.lo < 5 AND per.hi = 8 THEN 'K-8' WHEN per.lo < 5 AND per.hi = 12 THEN 'K-12' WHEN per.lo = 6 AND per.hi = 8 THEN '6-8' WHEN per.lo = 7 AND per.hi = 12 THEN '7-12' WHEN per.lo = 9 AND per.hi = 12 THEN '9-12' ELSE 'Unknown' END AS grades_served
FROM (SELECT DISTINCT district_code FROM districts) d LEFT JOIN per USING (district_code)
),
m_enrollment_change AS (
WITH ec AS (
  SELECT d.district_code, s.prior AS enrollment_prior, s.enrollment
  FROM (SELECT DISTINCT district_code FROM districts) d
  LEFT JOIN (SELECT district_code, SUM(enrollment) AS enrollment, (CASE WHEN COUNT((CASE WHEN regexp_matches(trim(replace(enrollment_prior, ',', '')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(replace(enrollment_prior, ',', '')) AS BIGINT) END)) = COUNT(*) THEN SUM((CASE WHEN regexp_matches(trim(replace(enrollment_prior, ',', '')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(replace(enrollment_prior, ',', '')) AS BIGINT) END)) END) AS prior FROM schools GROUP BY district_code) s
  USING (district_code))
SELECT district_code, enrollment_prior::BIGINT AS enrollment_prior, enrollment::BIGINT AS enrollment,
       (CASE WHEN (enrollment_prior) IS NULL OR (enrollment_prior) = 0 THEN NULL ELSE round_even(CAST(enrollment - enrollment_prior AS DOUBLE) * 100 / (enrollment_prior), 0) / 100 END) AS change
FROM ec
),
m_el_rollup_with_missing AS (
WITH el AS (
  SELECT district_code, COUNT(DISTINCT school_id) AS n_schools,
         COALESCE(SUM(CASE WHEN el_enrollment >= 0 THEN el_enrollment END), 0) AS el,
         SUM(enrollment) AS enrollment,
         COUNT(*) FILTER (WHERE el_enrollment IS NULL OR el_enrollment < 0) AS n_missing_el
  FROM schools GROUP BY district_code)
SELECT district_code, n_schools::BIGINT AS n_schools, el::BIGINT AS el, enrollment::BIGINT AS enrollment,
       n_missing_el::BIGINT AS n_missing_el, (CASE WHEN (enrollment) IS NULL OR (enrollment) = 0 THEN NULL ELSE round_even(CAST(el AS DOUBLE) * 100 / (enrollment), 0) / 100 END) AS pct_el
FROM el
),
m_turnaround_share AS (
WITH t AS (SELECT district_code, COUNT(DISTINCT school_id) AS n_schools,
                  COUNT(DISTINCT CASE WHEN support_type IS NOT NULL AND trim(support_type) <> '' THEN school_id END) AS n_flagged
           FROM schools GROUP BY district_code)
SELECT district_code, n_schools::BIGINT AS n_schools, n_flagged::BIGINT AS n_flagged, (CASE WHEN (n_schools) IS NULL OR (n_schools) = 0 THEN NULL ELSE round_even(CAST(n_flagged AS DOUBLE) * 100 / (n_schools), 0) / 100 END) AS share FROM t
),
m_district_type AS (
SELECT district_code, CASE lower(trim(org_type)) WHEN 'charter district' THEN 'Charter' WHEN 'regional school district' THEN 'Regional' WHEN 'regional educational service center' THEN 'Service Center' WHEN 'technical high school system' THEN 'Technical' WHEN 'endowed academy' THEN 'Endowed Academy' ELSE 'Traditional' END AS district_type FROM districts
),
m_district_urbanicity AS (
SELECT d.district_code, d.locale_code::INT AS locale_code, l.locale_name, l.urbanicity
FROM districts d LEFT JOIN locales l USING (locale_code)
)
SELECT d.district_code, d.district_name, d.state, sc.n_schools, hs.n_high_schools, gs.grades_served, ec.enrollment, ec.change,
       el.pct_el, ts.share AS turnaround_share, dt.district_type, du.urbanicity
FROM districts d
LEFT JOIN m_school_count sc USING (district_code)
LEFT JOIN m_high_school_count hs USING (district_code)
LEFT JOIN m_district_grade_span gs USING (district_code)
LEFT JOIN m_enrollment_change ec USING (district_code)
LEFT JOIN m_el_rollup_with_missing el USING (district_code)
LEFT JOIN m_turnaround_share ts USING (district_code)
LEFT JOIN m_district_type dt USING (district_code)
LEFT JOIN m_district_urbanicity du USING (district_code)
