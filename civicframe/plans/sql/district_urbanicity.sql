-- district_urbanicity: reference result in DuckDB SQL over the tables.
SELECT d.district_code, d.locale_code::INT AS locale_code, l.locale_name, l.urbanicity
FROM districts d LEFT JOIN locales l USING (locale_code)
