-- parent_el_rate: reference result in DuckDB SQL over the tables.
WITH el AS (
  SELECT district_code, COUNT(DISTINCT school_id) AS n_schools,
         COALESCE(SUM(CASE WHEN el_enrollment >= 0 THEN el_enrollment END), 0) AS el,
         SUM(enrollment) AS enrollment,
         COUNT(*) FILTER (WHERE el_enrollment IS NULL OR el_enrollment < 0) AS n_missing_el
  FROM schools GROUP BY district_code),
p AS (SELECT d.parent_unit, COUNT(*) AS n_districts,
             (CASE WHEN COUNT(CASE WHEN el.n_missing_el = 0 THEN el.el END) = COUNT(*) THEN SUM(CASE WHEN el.n_missing_el = 0 THEN el.el END) END) AS el, (CASE WHEN COUNT(el.enrollment) = COUNT(*) THEN SUM(el.enrollment) END) AS enrollment
      FROM el JOIN districts d USING (district_code) WHERE d.parent_unit IS NOT NULL GROUP BY d.parent_unit)
SELECT parent_unit, n_districts::BIGINT AS n_districts, el::BIGINT AS el, enrollment::BIGINT AS enrollment, (CASE WHEN (enrollment) IS NULL OR (enrollment) = 0 THEN NULL ELSE round_even(CAST(el AS DOUBLE) * 100 / (enrollment), 0) / 100 END) AS pct_el
FROM p
