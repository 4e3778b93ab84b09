-- indicator_change: reference result in DuckDB SQL over the tables.
WITH dec AS (
  SELECT entity_id, indicator_name, year,
         CASE WHEN n_rows = 1 THEN CASE WHEN trim(v) LIKE '<%' THEN 5.0 WHEN trim(v) LIKE '>%' THEN 91.0 WHEN regexp_matches(trim(regexp_replace(trim(v), '[,%$]', '', 'g')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CASE WHEN TRY_CAST(trim(regexp_replace(trim(v), '[,%$]', '', 'g')) AS DOUBLE) = 0 AND (trim(v) LIKE '$%' OR indicator_name = 'Cost per Pupil') THEN NULL ELSE TRY_CAST(trim(regexp_replace(trim(v), '[,%$]', '', 'g')) AS DOUBLE) END END END AS value_num,
         (CASE WHEN n_rows = 1 THEN 1 ELSE n_values END)::BIGINT AS n_conflicts
  FROM (SELECT entity_id, indicator_name, year, COUNT(*) AS n_rows,
               COUNT(DISTINCT value) + MAX(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values, MAX(value) AS v
        FROM (SELECT DISTINCT entity_id, entity_name, indicator_name, year, value FROM indicators)
        GROUP BY entity_id, indicator_name, year)),
c AS (SELECT entity_id, indicator_name, MAX(CASE WHEN year = '2023' THEN value_num END) AS value_2023,
             MAX(CASE WHEN year = '2024' THEN value_num END) AS value_2024
      FROM dec WHERE year IN ('2023', '2024') GROUP BY entity_id, indicator_name)
SELECT entity_id, indicator_name, value_2023, value_2024, (CASE WHEN (value_2023) IS NULL OR (value_2023) = 0 THEN NULL ELSE round_even((round(value_2024 * 10000) - round(value_2023 * 10000)) * 100 / round(value_2023 * 10000), 0) / 100 END) AS change FROM c
