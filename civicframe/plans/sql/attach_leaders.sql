-- attach_leaders: reference result in DuckDB SQL over the tables.
WITH lr AS (
  SELECT leader_id, state, first_name, last_name, title, CAST(generate_subscripts(string_split(district_names, '/'), 1) AS INT) AS piece_no,
         unnest(string_split(district_names, '/')) AS district_name
  FROM leaders WHERE district_names IS NOT NULL
  UNION ALL
  SELECT leader_id, state, first_name, last_name, title, CAST(NULL AS INT), CAST(NULL AS VARCHAR) FROM leaders WHERE district_names IS NULL)
SELECT d.district_code, d.district_name, d.state, l.leader_id, l.first_name, l.last_name, l.title
FROM districts d LEFT JOIN lr l
  ON l.district_name IS NOT NULL AND l.state = d.state
 AND lower(trim(regexp_replace(l.district_name, '\s+', ' ', 'g'))) = lower(trim(regexp_replace(d.district_name, '\s+', ' ', 'g')))
