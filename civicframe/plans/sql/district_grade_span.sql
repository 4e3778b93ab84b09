-- district_grade_span: reference result in DuckDB SQL over the tables.
WITH spans AS (SELECT grade_span, CASE WHEN g_k = 1 THEN 0 WHEN g_1 = 1 THEN 1 WHEN g_2 = 1 THEN 2 WHEN g_3 = 1 THEN 3 WHEN g_4 = 1 THEN 4 WHEN g_5 = 1 THEN 5 WHEN g_6 = 1 THEN 6 WHEN g_7 = 1 THEN 7 WHEN g_8 = 1 THEN 8 WHEN g_9 = 1 THEN 9 WHEN g_10 = 1 THEN 10 WHEN g_11 = 1 THEN 11 WHEN g_12 = 1 THEN 12 END AS lo, CASE WHEN g_12 = 1 THEN 12 WHEN g_11 = 1 THEN 11 WHEN g_10 = 1 THEN 10 WHEN g_9 = 1 THEN 9 WHEN g_8 = 1 THEN 8 WHEN g_7 = 1 THEN 7 WHEN g_6 = 1 THEN 6 WHEN g_5 = 1 THEN 5 WHEN g_4 = 1 THEN 4 WHEN g_3 = 1 THEN 3 WHEN g_2 = 1 THEN 2 WHEN g_1 = 1 THEN 1 WHEN g_k = 1 THEN 0 END AS hi, (g_9 = 1 OR g_10 = 1 OR g_11 = 1 OR g_12 = 1) AS high FROM grade_spans),
per AS (SELECT s.district_code, MIN(p.lo) AS lo, MAX(p.hi) AS hi FROM schools s JOIN spans p ON trim(s.grade_span) = p.grade_span GROUP BY s.district_code)
SELECT d.district_code, per.lo::INT AS min_grade, per.hi::INT AS max_grade, CASE WHEN per.lo < 5 AND per.hi = 6 THEN 'K-6' WHEN per.lo < 5 AND per.hi = 8 THEN 'K-8' WHEN per.lo < 5 AND per.hi = 12 THEN 'K-12' WHEN per.lo = 6 AND per.hi = 8 THEN '6-8' WHEN per.lo = 7 AND per.hi = 12 THEN '7-12' WHEN per.lo = 9 AND per.hi = 12 THEN '9-12' ELSE 'Unknown' END AS grades_served
FROM (SELECT DISTINCT district_code FROM districts) d LEFT JOIN per USING (district_code)
