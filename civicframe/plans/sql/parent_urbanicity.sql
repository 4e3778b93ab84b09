-- parent_urbanicity: reference result in DuckDB SQL over the tables.
WITH u AS (SELECT d.district_code, d.parent_unit, l.urbanicity FROM districts d LEFT JOIN locales l USING (locale_code) WHERE d.parent_unit IS NOT NULL),
v AS (SELECT parent_unit, urbanicity, COUNT(*) AS n FROM u WHERE urbanicity IS NOT NULL GROUP BY parent_unit, urbanicity),
b AS (SELECT *, row_number() OVER (PARTITION BY parent_unit ORDER BY n DESC, urbanicity ASC) AS rn FROM v),
p AS (SELECT parent_unit, COUNT(*) AS n_districts FROM u GROUP BY parent_unit)
SELECT p.parent_unit, p.n_districts::BIGINT AS n_districts, b.urbanicity, COALESCE(b.n, 0)::BIGINT AS n_votes
FROM p LEFT JOIN b ON b.parent_unit = p.parent_unit AND b.rn = 1
