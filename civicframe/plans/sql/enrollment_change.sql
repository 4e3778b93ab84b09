-- enrollment_change: reference result in DuckDB SQL over the tables.
WITH ec AS (
  SELECT d.district_code, s.prior AS enrollment_prior, s.enrollment
  FROM (SELECT DISTINCT district_code FROM districts) d
  LEFT JOIN (SELECT district_code, SUM(enrollment) AS enrollment, (CASE WHEN COUNT((CASE WHEN regexp_matches(trim(replace(enrollment_prior, ',', '')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(replace(enrollment_prior, ',', '')) AS BIGINT) END)) = COUNT(*) THEN SUM((CASE WHEN regexp_matches(trim(replace(enrollment_prior, ',', '')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(replace(enrollment_prior, ',', '')) AS BIGINT) END)) END) AS prior FROM schools GROUP BY district_code) s
  USING (district_code))
SELECT district_code, enrollment_prior::BIGINT AS enrollment_prior, enrollment::BIGINT AS enrollment,
       (CASE WHEN (enrollment_prior) IS NULL OR (enrollment_prior) = 0 THEN NULL ELSE round_even(CAST(enrollment - enrollment_prior AS DOUBLE) * 100 / (enrollment_prior), 0) / 100 END) AS change
FROM ec
