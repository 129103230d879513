-- Reference SQL (DuckDB) over the input tables: arrivals_by_citizenship
WITH file_lines AS (
    SELECT file_name,
           CASE WHEN body = '' THEN []::VARCHAR[]
                ELSE string_split_regex(regexp_replace(body, '\r?\n$', ''), '\r?\n') END AS parts
    FROM label_files
),
lines AS (
    SELECT file_name, CAST(unnest(generate_series(1, len(parts))) AS INTEGER) AS line_no, unnest(parts) AS line
    FROM file_lines
),
marked AS (
    SELECT *,
           CASE WHEN regexp_matches(line, '(?i)^\s*value\s+[^\s;]')
                THEN regexp_extract(line, '(?i)^\s*value\s+([^\s;]+)', 1) END AS opens,
           regexp_replace(line, '\s+$', '', 'g') LIKE '%;' AS closes
    FROM lines
),
scoped AS (
    SELECT *,
           last_value(opens IGNORE NULLS) OVER upto AS block,
           max(CASE WHEN opens IS NOT NULL THEN line_no END) OVER upto AS opened_at,
           max(CASE WHEN closes THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS closed_at
    FROM marked
    WINDOW upto AS (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
entries AS (
    SELECT file_name, block, line_no,
           regexp_replace(regexp_replace(regexp_replace(split_part(line, '=', 1), '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), '^\s+|\s+$', '', 'g') AS code,
           replace(regexp_replace(regexp_extract(line, '=\s*''(.*)''\s*;?\s*$', 1), '^\s+|\s+$', '', 'g'), '''''', '''') AS label
    FROM scoped
    WHERE opened_at IS NOT NULL AND (closed_at IS NULL OR closed_at < opened_at)
      AND regexp_matches(line, '^[^=]*=\s*''.*''\s*;?\s*$')
),
country_code AS (
    SELECT code, label AS country FROM (
        SELECT code, label, row_number() OVER (PARTITION BY code ORDER BY file_name DESC, line_no DESC) AS r
        FROM entries WHERE block = 'i94cntyl'
    ) WHERE r = 1
),
counts AS (SELECT (CASE WHEN NOT isnan(i94cit) AND trunc(i94cit) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94cit) AS INTEGER) END) AS citizen_country, count(DISTINCT cicid) AS arrivals FROM arrivals GROUP BY 1)
SELECT c.citizen_country, k.country, c.arrivals,
       c.arrivals / (SELECT count(DISTINCT cicid) FROM arrivals) AS share
FROM counts c LEFT JOIN country_code k ON CAST(c.citizen_country AS VARCHAR) = k.code
