-- leader_profile: reference result in DuckDB SQL over the tables.
WITH names AS (SELECT DISTINCT leader_id, state, lower(trim(regexp_replace(piece, '\s+', ' ', 'g'))) AS name
               FROM (SELECT leader_id, state, unnest(string_split(district_names, '/')) AS piece FROM leaders)),
per AS (SELECT n.leader_id, n.name, COUNT(d.district_code) AS fits, MIN(d.district_code) AS district_code
        FROM names n LEFT JOIN districts d ON d.state = n.state AND lower(trim(regexp_replace(d.district_name, '\s+', ' ', 'g'))) = n.name
        WHERE n.name <> '' GROUP BY n.leader_id, n.name),
s AS (SELECT district_code, COUNT(DISTINCT school_id) AS n_schools, SUM(enrollment) AS enrollment FROM schools GROUP BY district_code)
SELECT l.leader_id, l.state, l.first_name, l.last_name, l.title, COUNT(p.name)::BIGINT AS n_names,
       COUNT(*) FILTER (WHERE p.fits = 0)::BIGINT AS n_unmatched, COUNT(*) FILTER (WHERE p.fits > 1)::BIGINT AS n_ambiguous,
       COUNT(*) FILTER (WHERE p.fits = 1)::BIGINT AS n_districts,
       COALESCE(SUM(s.n_schools), 0)::BIGINT AS n_schools, COALESCE(SUM(s.enrollment), 0)::BIGINT AS enrollment
FROM leaders l LEFT JOIN per p ON p.leader_id = l.leader_id LEFT JOIN s ON p.fits = 1 AND s.district_code = p.district_code
GROUP BY l.leader_id, l.state, l.first_name, l.last_name, l.title
