-- proficiency_from_ranges: reference result in DuckDB SQL over the tables.
WITH r AS (
  SELECT district_code, subject, CASE WHEN trim(grade) = '11' THEN '9_12' ELSE '3_8' END AS band,
         round_even((CAST(regexp_extract(students_tested, '^\s*([0-9]+)\s*-\s*([0-9]+)\s*$', 1) AS DOUBLE) + CAST(regexp_extract(students_tested, '^\s*([0-9]+)\s*-\s*([0-9]+)\s*$', 2) AS DOUBLE)) / 2, 0)
           * round(100 * CASE WHEN regexp_matches(trim(replace(participation, '%', '')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(replace(participation, '%', '')) AS DOUBLE) END) AS tested,
         round(100 * CASE WHEN trim(proficient_percent) LIKE '<%' THEN 5.0 WHEN trim(proficient_percent) LIKE '>%' THEN 91.0 WHEN regexp_matches(trim(replace(trim(proficient_percent), '%', '')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(replace(trim(proficient_percent), '%', '')) AS DOUBLE) END) AS rate
  FROM assessments
  WHERE subgroup = 'All Students' AND level_of_data = 'District' AND regexp_matches(students_tested, '^\s*([0-9]+)\s*-\s*([0-9]+)\s*$')),
m AS (SELECT d.parent_unit, r.subject, r.band, r.tested, r.tested * r.rate AS proficient
      FROM r JOIN districts d USING (district_code) WHERE d.parent_unit IS NOT NULL),
a AS (SELECT parent_unit, subject, band,
             SUM(CASE WHEN tested IS NOT NULL AND proficient IS NOT NULL THEN tested END) AS tested,
             SUM(CASE WHEN tested IS NOT NULL AND proficient IS NOT NULL THEN proficient END) AS proficient
      FROM m GROUP BY parent_unit, subject, band)
SELECT parent_unit, subject, band, tested / 1e4 AS tested, proficient / 1e8 AS proficient, CASE WHEN tested > 0 THEN round_even(proficient / (tested * 100), 0) / 100 END AS pct_proficient FROM a
