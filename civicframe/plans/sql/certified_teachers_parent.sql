-- certified_teachers_parent: reference result in DuckDB SQL over the tables.
WITH dec AS (
  SELECT entity_id, indicator_name, year,
         CASE WHEN n_rows = 1 THEN CASE WHEN trim(v) LIKE '<%' THEN 5.0 WHEN trim(v) LIKE '>%' THEN 91.0 WHEN regexp_matches(trim(regexp_replace(trim(v), '[,%$]', '', 'g')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CASE WHEN TRY_CAST(trim(regexp_replace(trim(v), '[,%$]', '', 'g')) AS DOUBLE) = 0 AND (trim(v) LIKE '$%' OR indicator_name = 'Cost per Pupil') THEN NULL ELSE TRY_CAST(trim(regexp_replace(trim(v), '[,%$]', '', 'g')) AS DOUBLE) END END END AS value_num,
         (CASE WHEN n_rows = 1 THEN 1 ELSE n_values END)::BIGINT AS n_conflicts
  FROM (SELECT entity_id, indicator_name, year, COUNT(*) AS n_rows,
               COUNT(DISTINCT value) + MAX(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values, MAX(value) AS v
        FROM (SELECT DISTINCT entity_id, entity_name, indicator_name, year, value FROM indicators)
        GROUP BY entity_id, indicator_name, year)),
wide AS (SELECT entity_id, MAX(CASE WHEN indicator_name = 'Percent Economically Disadvantaged' THEN value_num END) AS pct_econ_disadv, MAX(CASE WHEN indicator_name = 'Percent Students with Disabilities' THEN value_num END) AS pct_disabilities, MAX(CASE WHEN indicator_name = 'Cost per Pupil' THEN value_num END) AS cost_per_pupil, MAX(CASE WHEN indicator_name = 'Graduation Rate' THEN value_num END) AS graduation_rate, MAX(CASE WHEN indicator_name = 'Attendance Rate' THEN value_num END) AS attendance_rate, MAX(CASE WHEN indicator_name = 'Percent Certified Teachers' THEN value_num END) AS pct_certified FROM dec WHERE year = '2024' GROUP BY entity_id),
per AS (SELECT d.parent_unit, w.pct_certified / 100.0 AS cert FROM wide w JOIN districts d ON d.district_code = w.entity_id WHERE d.parent_unit IS NOT NULL)
SELECT parent_unit, COUNT(*)::BIGINT AS n_districts,
       CASE WHEN COUNT(cert) = COUNT(*) THEN median(cert) END AS median_certified,
       round_even(SUM(round(cert * 10000)) * 100 / (COUNT(cert) * 10000), 0) / 100 AS mean_certified
FROM per GROUP BY parent_unit
