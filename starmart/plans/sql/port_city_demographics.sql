-- Reference SQL (DuckDB) over the input tables: port_city_demographics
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
city_code AS (
    SELECT code, label AS city FROM (
        SELECT code, label, row_number() OVER (PARTITION BY code ORDER BY file_name DESC, line_no DESC) AS r
        FROM entries WHERE block = '$i94prtl'
    ) WHERE r = 1
),
ports AS (
    SELECT code AS port_code, regexp_replace(regexp_extract(city, '^(.*),[^,]*$', 1), '^\s+|\s+$', '', 'g') AS city,
           regexp_replace(regexp_extract(city, ',([^,]*)$', 1), '^\s+|\s+$', '', 'g') AS state_code
    FROM city_code WHERE city LIKE '%,%'
),
matched AS (
    SELECT p.port_code, p.city, p.state_code, max((CASE WHEN regexp_full_match(regexp_replace(d.TotalPopulation, '^\s+|\s+$', '', 'g'), '\d+') THEN TRY_CAST(regexp_replace(d.TotalPopulation, '^\s+|\s+$', '', 'g') AS BIGINT) END)) AS total_population,
           max((CASE WHEN regexp_full_match(regexp_replace(d.ForeignBorn, '^\s+|\s+$', '', 'g'), '\d+') THEN TRY_CAST(regexp_replace(d.ForeignBorn, '^\s+|\s+$', '', 'g') AS BIGINT) END)) AS foreign_born
    FROM ports p JOIN demographics d ON upper(regexp_replace(d.City, '^\s+|\s+$', '', 'g')) = p.city AND d.StateCode = p.state_code
    GROUP BY ALL
),
counts AS (SELECT i94port, count(DISTINCT cicid) AS n FROM arrivals GROUP BY i94port)
SELECT m.port_code, m.city, m.state_code, m.total_population, m.foreign_born, COALESCE(c.n, 0) AS arrivals
FROM matched m LEFT JOIN counts c ON c.i94port = m.port_code
