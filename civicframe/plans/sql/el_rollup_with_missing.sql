-- el_rollup_with_missing: reference result in DuckDB SQL over the tables.
WITH el AS (
  SELECT district_code, COUNT(DISTINCT school_id) AS n_schools,
         COALESCE(SUM(CASE WHEN el_enrollment >= 0 THEN el_enrollment END), 0) AS el,
         SUM(enrollment) AS enrollment,
         COUNT(*) FILTER (WHERE el_enrollment IS NULL OR el_enrollment < 0) AS n_missing_el
  FROM schools GROUP BY district_code)
SELECT district_code, n_schools::BIGINT AS n_schools, el::BIGINT AS el, enrollment::BIGINT AS enrollment,
       n_missing_el::BIGINT AS n_missing_el, (CASE WHEN (enrollment) IS NULL OR (enrollment) = 0 THEN NULL ELSE round_even(CAST(el AS DOUBLE) * 100 / (enrollment), 0) / 100 END) AS pct_el
FROM el
