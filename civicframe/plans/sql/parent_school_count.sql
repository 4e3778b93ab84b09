-- parent_school_count: reference result in DuckDB SQL over the tables.
WITH spans AS (SELECT grade_span, CASE WHEN g_k = 1 THEN 0 WHEN g_1 = 1 THEN 1 WHEN g_2 = 1 THEN 2 WHEN g_3 = 1 THEN 3 WHEN g_4 = 1 THEN 4 WHEN g_5 = 1 THEN 5 WHEN g_6 = 1 THEN 6 WHEN g_7 = 1 THEN 7 WHEN g_8 = 1 THEN 8 WHEN g_9 = 1 THEN 9 WHEN g_10 = 1 THEN 10 WHEN g_11 = 1 THEN 11 WHEN g_12 = 1 THEN 12 END AS lo, CASE WHEN g_12 = 1 THEN 12 WHEN g_11 = 1 THEN 11 WHEN g_10 = 1 THEN 10 WHEN g_9 = 1 THEN 9 WHEN g_8 = 1 THEN 8 WHEN g_7 = 1 THEN 7 WHEN g_6 = 1 THEN 6 WHEN g_5 = 1 THEN 5 WHEN g_4 = 1 THEN 4 WHEN g_3 = 1 THEN 3 WHEN g_2 = 1 THEN 2 WHEN g_1 = 1 THEN 1 WHEN g_k = 1 THEN 0 END AS hi, (g_9 = 1 OR g_10 = 1 OR g_11 = 1 OR g_12 = 1) AS high FROM grade_spans),
per AS (SELECT district_code, COUNT(DISTINCT school_id) AS n_schools,
               COUNT(DISTINCT CASE WHEN p.high THEN school_id END) AS n_high
        FROM schools s LEFT JOIN spans p ON trim(s.grade_span) = p.grade_span GROUP BY district_code)
SELECT d.parent_unit, COUNT(*)::BIGINT AS n_districts, SUM(COALESCE(per.n_schools, 0))::BIGINT AS n_schools,
       SUM(COALESCE(per.n_high, 0))::BIGINT AS n_high_schools
FROM districts d LEFT JOIN per USING (district_code) WHERE d.parent_unit IS NOT NULL GROUP BY d.parent_unit
