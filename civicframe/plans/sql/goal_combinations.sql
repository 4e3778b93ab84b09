-- goal_combinations: reference result in DuckDB SQL over the tables.
WITH cur AS (SELECT respondent_id, district_code, state, submitted_at, CASE WHEN q3_1 = -99 THEN NULL ELSE q3_1 END AS q3_1, CASE WHEN q3_2 = -99 THEN NULL ELSE q3_2 END AS q3_2, CASE WHEN q3_3 = -99 THEN NULL ELSE q3_3 END AS q3_3, CASE WHEN q3_4 = -99 THEN NULL ELSE q3_4 END AS q3_4, CASE WHEN q3_5 = -99 THEN NULL ELSE q3_5 END AS q3_5, CASE WHEN q3_6 = -99 THEN NULL ELSE q3_6 END AS q3_6, CASE WHEN q3_7 = -99 THEN NULL ELSE q3_7 END AS q3_7, CASE WHEN q3_8 = -99 THEN NULL ELSE q3_8 END AS q3_8, CASE WHEN q3_9 = -99 THEN NULL ELSE q3_9 END AS q3_9, CASE WHEN q8_1 = -99 THEN NULL ELSE q8_1 END AS q8_1, CASE WHEN q8_2 = -99 THEN NULL ELSE q8_2 END AS q8_2, CASE WHEN q8_3 = -99 THEN NULL ELSE q8_3 END AS q8_3, CASE WHEN q8_4 = -99 THEN NULL ELSE q8_4 END AS q8_4, CASE WHEN q8_5 = -99 THEN NULL ELSE q8_5 END AS q8_5, CASE WHEN q8_6 = -99 THEN NULL ELSE q8_6 END AS q8_6, CASE WHEN q8_7 = -99 THEN NULL ELSE q8_7 END AS q8_7, CASE WHEN q8_8 = -99 THEN NULL ELSE q8_8 END AS q8_8, CASE WHEN q8_9 = -99 THEN NULL ELSE q8_9 END AS q8_9, CASE WHEN q9_1 = -99 THEN NULL ELSE q9_1 END AS q9_1, CASE WHEN q9_2 = -99 THEN NULL ELSE q9_2 END AS q9_2, CASE WHEN q9_3 = -99 THEN NULL ELSE q9_3 END AS q9_3, CASE WHEN q9_4 = -99 THEN NULL ELSE q9_4 END AS q9_4, CASE WHEN q9_5 = -99 THEN NULL ELSE q9_5 END AS q9_5, CASE WHEN q9_6 = -99 THEN NULL ELSE q9_6 END AS q9_6, CASE WHEN q10_1 = -99 THEN NULL ELSE q10_1 END AS q10_1, CASE WHEN q10_2 = -99 THEN NULL ELSE q10_2 END AS q10_2, CASE WHEN q10_3 = -99 THEN NULL ELSE q10_3 END AS q10_3, CASE WHEN q10_4 = -99 THEN NULL ELSE q10_4 END AS q10_4, CASE WHEN q10_5 = -99 THEN NULL ELSE q10_5 END AS q10_5, CASE WHEN q10_6 = -99 THEN NULL ELSE q10_6 END AS q10_6, CASE WHEN q10_7 = -99 THEN NULL ELSE q10_7 END AS q10_7, CASE WHEN q10_8 = -99 THEN NULL ELSE q10_8 END AS q10_8 FROM (SELECT *, row_number() OVER (PARTITION BY respondent_id ORDER BY submitted_at DESC, received_at DESC, [CAST(q3_1 AS VARCHAR), CAST(q3_2 AS VARCHAR), CAST(q3_3 AS VARCHAR), CAST(q3_4 AS VARCHAR), CAST(q3_5 AS VARCHAR), CAST(q3_6 AS VARCHAR), CAST(q3_7 AS VARCHAR), CAST(q3_8 AS VARCHAR), CAST(q3_9 AS VARCHAR), CAST(q8_1 AS VARCHAR), CAST(q8_2 AS VARCHAR), CAST(q8_3 AS VARCHAR), CAST(q8_4 AS VARCHAR), CAST(q8_5 AS VARCHAR), CAST(q8_6 AS VARCHAR), CAST(q8_7 AS VARCHAR), CAST(q8_8 AS VARCHAR), CAST(q8_9 AS VARCHAR), CAST(q9_1 AS VARCHAR), CAST(q9_2 AS VARCHAR), CAST(q9_3 AS VARCHAR), CAST(q9_4 AS VARCHAR), CAST(q9_5 AS VARCHAR), CAST(q9_6 AS VARCHAR), CAST(q10_1 AS VARCHAR), CAST(q10_2 AS VARCHAR), CAST(q10_3 AS VARCHAR), CAST(q10_4 AS VARCHAR), CAST(q10_5 AS VARCHAR), CAST(q10_6 AS VARCHAR), CAST(q10_7 AS VARCHAR), CAST(q10_8 AS VARCHAR)] DESC) AS rn FROM (SELECT DISTINCT * FROM survey_responses)) WHERE rn = 1),
gl AS (SELECT respondent_id, state, district_code, item, v FROM (UNPIVOT cur ON q3_1, q3_2, q3_3, q3_4, q3_5, q3_6, q3_7, q3_8, q3_9 INTO NAME item VALUE v)),
combo AS (SELECT c.respondent_id,
                 (SELECT string_agg(i.label, ' + ' ORDER BY i.position) FROM gl JOIN survey_items i USING (item)
                  WHERE gl.respondent_id = c.respondent_id AND gl.v = 1) AS combination,
                 (SELECT COUNT(*) FROM gl WHERE gl.respondent_id = c.respondent_id AND gl.v = 1) AS n_goals
          FROM cur c)
SELECT combination, n_goals::INT AS n_goals, COUNT(*)::BIGINT AS n, (CASE WHEN ((SELECT COUNT(*) FROM cur)) IS NULL OR ((SELECT COUNT(*) FROM cur)) = 0 THEN NULL ELSE round_even(CAST(COUNT(*) AS DOUBLE) * 1000 / ((SELECT COUNT(*) FROM cur)), 0) / 1000 END) AS share
FROM combo WHERE n_goals > 0 GROUP BY combination, n_goals
