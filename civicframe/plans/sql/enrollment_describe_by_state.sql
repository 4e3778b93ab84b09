-- enrollment_describe_by_state: reference result in DuckDB SQL over the tables.
SELECT d.state, COUNT(s.enrollment)::BIGINT AS n, (CASE WHEN (COUNT(s.enrollment)) IS NULL OR (COUNT(s.enrollment)) = 0 THEN NULL ELSE round_even(CAST(SUM(s.enrollment) AS DOUBLE) * 100 / (COUNT(s.enrollment)), 0) / 100 END) AS mean,
       round_even(stddev_samp(s.enrollment), 2) AS sd, round_even(median(s.enrollment), 2) AS median,
       MIN(s.enrollment)::BIGINT AS min, MAX(s.enrollment)::BIGINT AS max, (MAX(s.enrollment) - MIN(s.enrollment))::BIGINT AS range
FROM schools s JOIN districts d USING (district_code) GROUP BY d.state
