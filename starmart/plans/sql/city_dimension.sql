-- Reference SQL (DuckDB) over the input tables: city_dimension
WITH city_code AS (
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
)
SELECT code, city FROM city_code
),
state_code AS (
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
state_code AS (
    SELECT code, label AS state FROM (
        SELECT code, label, row_number() OVER (PARTITION BY code ORDER BY file_name DESC, line_no DESC) AS r
        FROM entries WHERE block = 'i94addrl'
    ) WHERE r = 1
)
SELECT code, state FROM state_code
),
ports AS (
    SELECT upper(regexp_replace(regexp_extract(city, '^(.*),[^,]*$', 1), '^\s+|\s+$', '', 'g')) AS city,
           regexp_replace(regexp_extract(city, ',([^,]*)$', 1), '^\s+|\s+$', '', 'g') AS state_code, code
    FROM city_code WHERE city LIKE '%,%'
),
found AS (
    SELECT city, state_code, code, NULL::BIGINT AS population, NULL AS place FROM ports WHERE state_code IN (SELECT code FROM state_code)
    UNION ALL
    SELECT upper(regexp_replace(City, '^\s+|\s+$', '', 'g')), regexp_replace(StateCode, '^\s+|\s+$', '', 'g'), NULL,
           CASE WHEN regexp_full_match(regexp_replace(TotalPopulation, '^\s+|\s+$', '', 'g'), '\d+') THEN TRY_CAST(regexp_replace(TotalPopulation, '^\s+|\s+$', '', 'g') AS BIGINT) END, NULL
    FROM demographics
    UNION ALL
    SELECT upper(regexp_replace(City, '^\s+|\s+$', '', 'g')), regexp_replace(StateCode, '^\s+|\s+$', '', 'g'), NULL, NULL, Latitude || ' ' || Longitude FROM us_temperatures
)
SELECT city, state_code, coalesce(list_sort(list(DISTINCT code) FILTER (WHERE code IS NOT NULL)), []) AS port_codes,
       max(population) AS total_population, count(DISTINCT place) AS n_series
FROM found GROUP BY city, state_code
