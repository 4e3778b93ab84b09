-- parent_enrollment_change: reference result in DuckDB SQL over the tables.
WITH ec AS (
  SELECT d.district_code, s.prior AS enrollment_prior, s.enrollment
  FROM (SELECT DISTINCT district_code FROM districts) d
  LEFT JOIN (SELECT district_code, SUM(enrollment) AS enrollment, (CASE WHEN COUNT((CASE WHEN regexp_matches(trim(replace(enrollment_prior, ',', '')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(replace(enrollment_prior, ',', '')) AS BIGINT) END)) = COUNT(*) THEN SUM((CASE WHEN regexp_matches(trim(replace(enrollment_prior, ',', '')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(replace(enrollment_prior, ',', '')) AS BIGINT) END)) END) AS prior FROM schools GROUP BY district_code) s
  USING (district_code)),
p AS (SELECT d.parent_unit, COUNT(*) AS n_districts, (CASE WHEN COUNT(ec.enrollment_prior) = COUNT(*) THEN SUM(ec.enrollment_prior) END) AS prior, (CASE WHEN COUNT(ec.enrollment) = COUNT(*) THEN SUM(ec.enrollment) END) AS enrollment
      FROM ec JOIN districts d USING (district_code) WHERE d.parent_unit IS NOT NULL GROUP BY d.parent_unit)
SELECT parent_unit, n_districts::BIGINT AS n_districts, prior::BIGINT AS enrollment_prior, enrollment::BIGINT AS enrollment,
       (CASE WHEN (prior) IS NULL OR (prior) = 0 THEN NULL ELSE round_even(CAST(enrollment - prior AS DOUBLE) * 100 / (prior), 0) / 100 END) AS change
FROM p
