-- language_table: reference result in DuckDB SQL over the tables.
SELECT trim(regexp_replace(trim(substr(rtrim(Geography), 1, length(rtrim(Geography)) - 2)), ',$', '')) AS district,
       right(rtrim(Geography), 2) AS state,
       NULLIF(TotalPop5Plus_Est, -888888888)::BIGINT AS total_pop,
       NULLIF(EnglishOnly_Pct, -888888888) AS pct_englishonly, NULLIF(Spanish_Pct, -888888888) AS pct_spanish,
       NULLIF(IndoEuropean_Pct, -888888888) AS pct_indoeuropean, NULLIF(AsianPacific_Pct, -888888888) AS pct_asianpacific,
       NULLIF(OtherLang_Pct, -888888888) AS pct_otherlang
FROM language_extract
