-- proficiency_from_levels: reference result in DuckDB SQL over the tables.
WITH lv AS (
  SELECT district_code, subject, subgroup,
         CASE WHEN trim(grade) = '11' THEN '9_12' WHEN TRY_CAST(trim(grade) AS INT) BETWEEN 3 AND 8 THEN '3_8' END AS band,
         (CASE WHEN regexp_matches(trim(replace(students_tested, ',', '')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(replace(students_tested, ',', '')) AS BIGINT) END) AS tested,
         (CASE WHEN regexp_matches(trim(replace(level1, ',', '')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(replace(level1, ',', '')) AS BIGINT) END) AS n1, (trim(level1) = '*') AS s1, (CASE WHEN regexp_matches(trim(replace(level2, ',', '')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(replace(level2, ',', '')) AS BIGINT) END) AS n2, (trim(level2) = '*') AS s2, (CASE WHEN regexp_matches(trim(replace(level3, ',', '')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(replace(level3, ',', '')) AS BIGINT) END) AS n3, (trim(level3) = '*') AS s3, (CASE WHEN regexp_matches(trim(replace(level4, ',', '')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(replace(level4, ',', '')) AS BIGINT) END) AS n4, (trim(level4) = '*') AS s4,
         (CASE WHEN trim(proficient_percent) LIKE '<%' THEN 5.0 WHEN trim(proficient_percent) LIKE '>%' THEN 91.0 WHEN regexp_matches(trim(replace(trim(proficient_percent), '%', '')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(replace(trim(proficient_percent), '%', '')) AS DOUBLE) END) AS pub
  FROM assessments WHERE level1 IS NOT NULL AND level_of_data = 'District'),
lf AS (SELECT *, CAST(tested - (COALESCE(n1, 0) + COALESCE(n2, 0) + COALESCE(n3, 0) + COALESCE(n4, 0)) AS DOUBLE)
                 / NULLIF(s1::INT + s2::INT + s3::INT + s4::INT, 0) AS fill FROM lv WHERE band IS NOT NULL),
lp AS (SELECT *, round_even((CASE WHEN s3 THEN fill ELSE n3 END) + (CASE WHEN s4 THEN fill ELSE n4 END), 0) AS proficient FROM lf),
la AS (SELECT district_code, subject, subgroup, band, SUM(tested) AS tested, SUM(proficient) AS proficient, MAX(pub) AS pub
       FROM lp GROUP BY district_code, subject, subgroup, band),
levels AS (SELECT district_code, subject, subgroup, band, tested::BIGINT AS tested, proficient::BIGINT AS proficient,
                  CASE WHEN tested IS NULL OR tested = 0 THEN NULL WHEN band = '9_12' AND pub IS NOT NULL THEN round_even(pub, 0) / 100
                       ELSE (CASE WHEN (tested) IS NULL OR (tested) = 0 THEN NULL ELSE round_even(CAST(proficient AS DOUBLE) * 100 / (tested), 0) / 100 END) END AS pct_proficient FROM la)
SELECT * FROM levels
