-- school_count: reference result in DuckDB SQL over the tables.
SELECT d.district_code, COALESCE(s.n_schools, 0)::BIGINT AS n_schools, COALESCE(s.enrollment, 0)::BIGINT AS enrollment
FROM (SELECT DISTINCT district_code FROM districts) d
LEFT JOIN (SELECT district_code, COUNT(DISTINCT school_id) AS n_schools, SUM(enrollment) AS enrollment FROM schools GROUP BY district_code) s
USING (district_code)
