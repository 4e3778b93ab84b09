-- language_parent_shares_strict: reference result in DuckDB SQL over the tables.
WITH e AS (SELECT d.parent_unit, d.district_code, x.* FROM districts d LEFT JOIN language_extract x ON CAST(d.district_code AS VARCHAR) = x.LEAID WHERE d.parent_unit IS NOT NULL)
SELECT parent_unit, COUNT(DISTINCT district_code)::BIGINT AS n_districts,
       CASE WHEN bool_and(EnglishOnly_Pct IS NOT NULL) THEN round_even(SUM(round_even(EnglishOnly_Pct, 0)) / COUNT(*), 0) / 100 END AS english_only,
       CASE WHEN bool_and(Spanish_Pct IS NOT NULL) THEN round_even(SUM(round_even(Spanish_Pct, 0)) / COUNT(*), 0) / 100 END AS spanish,
       CASE WHEN bool_and(IndoEuropean_Pct IS NOT NULL) THEN round_even(SUM(round_even(IndoEuropean_Pct, 0)) / COUNT(*), 0) / 100 END AS indo_european,
       CASE WHEN bool_and(AsianPacific_Pct IS NOT NULL) THEN round_even(SUM(round_even(AsianPacific_Pct, 0)) / COUNT(*), 0) / 100 END AS asian_pacific,
       CASE WHEN bool_and(OtherLang_Pct IS NOT NULL) THEN round_even(SUM(round_even(OtherLang_Pct, 0)) / COUNT(*), 0) / 100 END AS other_language
FROM e GROUP BY parent_unit
