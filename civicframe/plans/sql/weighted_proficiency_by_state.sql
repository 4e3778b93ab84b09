-- weighted_proficiency_by_state: reference result in DuckDB SQL over the tables.
WITH r AS (
  SELECT state, subject, grade, district_code, TRY_CAST(trim(replace(students_tested, ',', '')) AS BIGINT) AS tested, TRY_CAST(trim(replace(proficient_percent, '%', '')) AS DOUBLE) AS pct
  FROM assessments
  WHERE subgroup = 'All Students' AND level_of_data = 'District' AND regexp_matches(trim(replace(students_tested, ',', '')), '^[0-9]+$') AND regexp_matches(trim(replace(proficient_percent, '%', '')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))
SELECT state, subject, grade, COUNT(DISTINCT district_code)::BIGINT AS n_districts, SUM(tested)::BIGINT AS tested,
       (CASE WHEN (SUM(tested) * 100) IS NULL OR (SUM(tested) * 100) = 0 THEN NULL ELSE round_even(CAST(SUM(tested * pct) AS DOUBLE) * 1000 / (SUM(tested) * 100), 0) / 1000 END) AS pct
FROM r GROUP BY state, subject, grade
