-- report_restatements: reference result in DuckDB SQL over the tables.
WITH lines AS (SELECT DISTINCT '/' || file_name AS file_name, line_no, cells FROM report_lines
               UNION ALL SELECT DISTINCT epoch_us(delivered_at) || '/' || file_name, line_no, cells FROM report_deliveries),
hdr AS (SELECT file_name, MIN(line_no) AS header_line, arg_min(cells, line_no) AS header FROM lines WHERE lower(trim(regexp_replace(cells[1], '\s+', ' ', 'g'))) = 'district' GROUP BY file_name),
dl AS (SELECT l.file_name, l.line_no, l.cells, h.header,
              lag(l.cells) OVER (PARTITION BY l.file_name ORDER BY l.line_no) AS prev,
              NULLIF(trim(regexp_replace(l.cells[1], '\s+', ' ', 'g')), '') AS nm,
              CASE WHEN regexp_matches(regexp_replace(l.cells[2], '[="\s]', '', 'g'), '^[0-9]+$')
                   THEN CAST(regexp_replace(l.cells[2], '[="\s]', '', 'g') AS BIGINT) END AS cd
       FROM lines l JOIN hdr h USING (file_name)
       WHERE l.line_no > h.header_line AND len(l.cells) = len(h.header)
         AND COALESCE(trim(regexp_replace(l.cells[3], '\s+', ' ', 'g')), '') <> ''
         AND lower(trim(regexp_replace(l.cells[1], '\s+', ' ', 'g'))) <> 'district'
         AND NOT starts_with(lower(trim(regexp_replace(l.cells[1], '\s+', ' ', 'g'))), 'state total')),
filled AS (SELECT *, last_value(nm IGNORE NULLS) OVER w AS district_name, last_value(cd IGNORE NULLS) OVER w AS district_code
           FROM dl WINDOW w AS (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
kept AS (SELECT * FROM filled WHERE prev IS NULL OR cells <> prev),
idx AS (SELECT *, unnest(range(5, len(cells) + 1)) AS i FROM kept),
ingest AS (
  SELECT file_name, line_no, split_part(file_name, '_', 1) AS kind, TRY_CAST(split_part(file_name, '_', 3) AS INT) AS year_start,
         district_code, district_name, NULLIF(trim(regexp_replace(cells[4], '\s+', ' ', 'g')), '') AS school_code, trim(regexp_replace(cells[3], '\s+', ' ', 'g')) AS school_name,
         regexp_replace(header[i], '^\s+|\s+$', '', 'g') AS category, (CASE WHEN regexp_matches(trim(replace(cells[i], ',', '')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(replace(cells[i], ',', '')) AS BIGINT) END) AS count, COALESCE(trim(cells[i]) = '*', false) AS suppressed, i
  FROM idx),
named AS (SELECT regexp_replace(file_name, '^[^/]*/', '') AS file_name, COALESCE(TRY_CAST(split_part(file_name, '/', 1) AS BIGINT), -1) AS version, district_code, count FROM ingest WHERE lower(category) = 'total'),
latest AS (SELECT file_name, max(version) AS version FROM (SELECT file_name, epoch_us(delivered_at) AS version FROM report_deliveries UNION ALL SELECT file_name, -1 FROM report_lines) GROUP BY file_name),
sides AS (SELECT n.*, n.version = -1 AS first, n.version = l.version AS now FROM named n JOIN latest l USING (file_name)),
sums AS (SELECT district_code, split_part(file_name, '_', 1) AS kind, TRY_CAST(split_part(file_name, '_', 3) AS INT) AS year_start,
                COALESCE(sum(count) FILTER (first), 0) AS enrollment_first, count(*) FILTER (first AND count IS NULL) AS n_missing_first, count(*) FILTER (first) AS lines_first,
                COALESCE(sum(count) FILTER (now), 0) AS enrollment, count(*) FILTER (now AND count IS NULL) AS n_missing, count(*) FILTER (now) AS lines_now
         FROM sides WHERE first OR now GROUP BY ALL)
SELECT district_code, kind, year_start, enrollment_first, n_missing_first, enrollment, n_missing,
       CASE WHEN lines_first = 0 THEN 'new' WHEN lines_now = 0 THEN 'withdrawn'
            WHEN (enrollment_first, n_missing_first) <> (enrollment, n_missing) THEN 'revised' ELSE 'unchanged' END AS status
FROM sums
