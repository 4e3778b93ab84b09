-- parent_language_shares: reference result in DuckDB SQL over the tables.
WITH e AS (SELECT d.parent_unit, d.district_code, round_even(x.EnglishOnly_Pct, 0) AS eng, round_even(x.Spanish_Pct, 0) AS spa
           FROM language_extract x JOIN districts d ON CAST(d.district_code AS VARCHAR) = x.LEAID WHERE d.parent_unit IS NOT NULL)
SELECT parent_unit, COUNT(DISTINCT district_code)::BIGINT AS n_districts,
       (CASE WHEN (COUNT(eng) * 100) IS NULL OR (COUNT(eng) * 100) = 0 THEN NULL ELSE round_even(CAST(SUM(eng) AS DOUBLE) * 100 / (COUNT(eng) * 100), 0) / 100 END) AS english_only, (CASE WHEN (COUNT(spa) * 100) IS NULL OR (COUNT(spa) * 100) = 0 THEN NULL ELSE round_even(CAST(SUM(spa) AS DOUBLE) * 100 / (COUNT(spa) * 100), 0) / 100 END) AS spanish
FROM e GROUP BY parent_unit
