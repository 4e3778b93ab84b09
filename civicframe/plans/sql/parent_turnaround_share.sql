-- parent_turnaround_share: reference result in DuckDB SQL over the tables.
WITH t AS (SELECT d.parent_unit, COUNT(DISTINCT s.school_id) AS n_schools,
                  COUNT(DISTINCT CASE WHEN lower(trim(s.support_type)) = 'turnaround' THEN s.school_id END) AS n_flagged
           FROM schools s JOIN districts d USING (district_code) WHERE d.parent_unit IS NOT NULL GROUP BY d.parent_unit)
SELECT parent_unit, n_schools::BIGINT AS n_schools, n_flagged::BIGINT AS n_flagged, (CASE WHEN (n_schools) IS NULL OR (n_schools) = 0 THEN NULL ELSE round_even(CAST(n_flagged AS DOUBLE) * 100 / (n_schools), 0) / 100 END) AS share FROM t
