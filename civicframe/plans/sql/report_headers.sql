-- report_headers: reference result in DuckDB SQL over the tables.
WITH lines AS (SELECT DISTINCT file_name, line_no, cells FROM report_lines),
hdr AS (SELECT file_name, arg_min(cells, line_no) AS header FROM lines WHERE lower(trim(regexp_replace(cells[1], '\s+', ' ', 'g'))) = 'district' GROUP BY file_name),
cells AS (SELECT file_name, generate_subscripts(header, 1) AS position, unnest(header) AS header FROM hdr),
named AS (SELECT *, regexp_replace(regexp_replace(replace(replace(lower(COALESCE(header, '')), '#', ' number '), '%', ' percent '), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS b FROM cells),
based AS (SELECT *, CASE WHEN b = '' THEN 'x' WHEN regexp_matches(b, '^[0-9]') THEN 'x' || b ELSE b END AS base FROM named)
SELECT file_name, position::INT AS position, header,
       CASE WHEN row_number() OVER (PARTITION BY file_name, base ORDER BY position) = 1 THEN base
            ELSE base || '_' || row_number() OVER (PARTITION BY file_name, base ORDER BY position) END AS column_name
FROM based
