-- district_name_crosswalk: reference result in DuckDB SQL over the tables. It compares every contact with every district of the state.
WITH names AS (SELECT 'contact' AS side, contact_id AS id, state, district_name AS name FROM contact_list
               UNION ALL SELECT 'district', district_code, state, district_name FROM districts),
words AS (SELECT side, id, state, string_split(trim(regexp_replace(strip_accents(lower(name)), '[^\p{L}\p{Nd}]+', ' ', 'g')), ' ') AS words FROM names),
plain AS (SELECT side, id, state, array_to_string(list_transform(words, lambda w: CASE w WHEN 'sd' THEN 'school district' WHEN 'ps' THEN 'public schools'
                                                  WHEN 'sch' THEN 'school' WHEN 'dist' THEN 'district' WHEN 'reg' THEN 'regional' ELSE w END), ' ') AS name FROM words),
pairs AS (SELECT c.id AS contact_id, d.id AS district_code, levenshtein(c.name, d.name) AS distance
          FROM plain c JOIN plain d ON c.side = 'contact' AND d.side = 'district' AND c.state = d.state AND c.name <> '' AND d.name <> ''),
near AS (SELECT *, min(distance) OVER (PARTITION BY contact_id) AS nearest FROM pairs),
found AS (SELECT contact_id, min(distance) AS distance, count(*) AS n, min(district_code) AS district_code FROM near WHERE distance = nearest AND distance <= 2 GROUP BY contact_id)
SELECT contact_id, CAST(distance AS INT) AS distance, COALESCE(n, 0) AS n_districts, CASE WHEN n = 1 THEN district_code END AS district_code,
       CASE WHEN n IS NULL THEN 'none' WHEN n > 1 THEN 'ambiguous' WHEN distance = 0 THEN 'exact' ELSE 'close' END AS status
FROM contact_list LEFT JOIN found USING (contact_id)
