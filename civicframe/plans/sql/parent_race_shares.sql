-- parent_race_shares: reference result in DuckDB SQL over the tables.
WITH lines AS (SELECT DISTINCT file_name, line_no, cells FROM report_lines),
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
lvl AS (SELECT file_name, line_no, any_value(kind) AS kind, any_value(year_start) AS year_start, any_value(district_code) AS district_code,
               any_value(school_code) AS school_code,
               SUM(CASE WHEN lower(category) <> 'total' THEN COALESCE(count, 0) ELSE 0 END) AS known_sum,
               COUNT(*) FILTER (WHERE lower(category) <> 'total' AND suppressed) AS n_suppressed,
               COUNT(*) FILTER (WHERE lower(category) <> 'total' AND count IS NULL) AS n_missing,
               arg_min(CASE WHEN lower(category) = 'total' THEN count END, CASE WHEN lower(category) = 'total' THEN i END) AS total
        FROM ingest GROUP BY file_name, line_no),
imp AS (SELECT g.file_name, g.line_no, g.kind, g.year_start, g.district_code, g.school_code, g.category,
               COALESCE(CAST(g.count AS DOUBLE), CAST(l.total - l.known_sum AS DOUBLE) / NULLIF(l.n_missing, 0)) AS count,
               g.count IS NULL AS imputed, l.total
        FROM ingest g JOIN lvl l USING (file_name, line_no) WHERE lower(g.category) <> 'total'),
rl AS (SELECT file_name, line_no, any_value(district_code) AS district_code, any_value(year_start) AS year_start, any_value(total) AS total, MAX(CASE WHEN category = 'American Indian or Alaska Native' THEN count END) AS aian, MAX(CASE WHEN category = 'Asian' THEN count END) AS asian, MAX(CASE WHEN category = 'Black or African American' THEN count END) AS black, MAX(CASE WHEN category = 'Hispanic/Latino of any race' THEN count END) AS hispanic, MAX(CASE WHEN category = 'Native Hawaiian or Other Pacific Islander' THEN count END) AS nhpi, MAX(CASE WHEN category = 'Two or More Races' THEN count END) AS multi, MAX(CASE WHEN category = 'White' THEN count END) AS white FROM imp WHERE kind = 'race' GROUP BY file_name, line_no),
rd AS (SELECT district_code, year_start, (CASE WHEN COUNT(total) = COUNT(*) THEN SUM(total) END) AS total, (CASE WHEN COUNT(aian) = COUNT(*) THEN SUM(aian) END) AS aian, (CASE WHEN COUNT(asian) = COUNT(*) THEN SUM(asian) END) AS asian, (CASE WHEN COUNT(black) = COUNT(*) THEN SUM(black) END) AS black, (CASE WHEN COUNT(hispanic) = COUNT(*) THEN SUM(hispanic) END) AS hispanic, (CASE WHEN COUNT(nhpi) = COUNT(*) THEN SUM(nhpi) END) AS nhpi, (CASE WHEN COUNT(multi) = COUNT(*) THEN SUM(multi) END) AS multi, (CASE WHEN COUNT(white) = COUNT(*) THEN SUM(white) END) AS white FROM rl GROUP BY district_code, year_start),
rp AS (SELECT d.parent_unit, rd.year_start, (CASE WHEN COUNT(rd.total) = COUNT(*) THEN SUM(rd.total) END) AS total, (CASE WHEN COUNT(rd.aian) = COUNT(*) THEN SUM(rd.aian) END) AS aian, (CASE WHEN COUNT(rd.asian) = COUNT(*) THEN SUM(rd.asian) END) AS asian, (CASE WHEN COUNT(rd.black) = COUNT(*) THEN SUM(rd.black) END) AS black, (CASE WHEN COUNT(rd.hispanic) = COUNT(*) THEN SUM(rd.hispanic) END) AS hispanic, (CASE WHEN COUNT(rd.nhpi) = COUNT(*) THEN SUM(rd.nhpi) END) AS nhpi, (CASE WHEN COUNT(rd.multi) = COUNT(*) THEN SUM(rd.multi) END) AS multi, (CASE WHEN COUNT(rd.white) = COUNT(*) THEN SUM(rd.white) END) AS white FROM rd JOIN districts d USING (district_code) WHERE d.parent_unit IS NOT NULL GROUP BY d.parent_unit, rd.year_start)
SELECT parent_unit, year_start, total::BIGINT AS total, (CASE WHEN (total) IS NULL OR (total) = 0 THEN NULL ELSE round_even(CAST(aian AS DOUBLE) * 100 / (total), 0) / 100 END) AS pct_aian, (CASE WHEN (total) IS NULL OR (total) = 0 THEN NULL ELSE round_even(CAST(asian + nhpi AS DOUBLE) * 100 / (total), 0) / 100 END) AS pct_aapi, (CASE WHEN (total) IS NULL OR (total) = 0 THEN NULL ELSE round_even(CAST(black AS DOUBLE) * 100 / (total), 0) / 100 END) AS pct_black, (CASE WHEN (total) IS NULL OR (total) = 0 THEN NULL ELSE round_even(CAST(hispanic AS DOUBLE) * 100 / (total), 0) / 100 END) AS pct_hispanic, (CASE WHEN (total) IS NULL OR (total) = 0 THEN NULL ELSE round_even(CAST(multi AS DOUBLE) * 100 / (total), 0) / 100 END) AS pct_multiracial, (CASE WHEN (total) IS NULL OR (total) = 0 THEN NULL ELSE round_even(CAST(white AS DOUBLE) * 100 / (total), 0) / 100 END) AS pct_white FROM rp
