-- Reference SQL (DuckDB) over the input tables: arrival_month_climate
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
parsed AS (
    SELECT City AS city, Country AS country, Latitude AS latitude, Longitude AS longitude,
           date_trunc('month', (CASE WHEN regexp_full_match(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}(-\d{1,2})?') THEN TRY_CAST(regexp_extract(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '^(\d{4})', 1) || '-' || lpad(regexp_extract(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '^\d{4}-(\d{1,2})', 1), 2, '0') || '-' || lpad(COALESCE(NULLIF(regexp_extract(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{1,2}-(\d{1,2})$', 1), ''), '1'), 2, '0') AS DATE) END))::DATE AS dt, (CASE WHEN regexp_full_match(regexp_replace(AverageTemperature, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_replace(AverageTemperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS value
    FROM temperatures
),
readings AS (
    SELECT city, country, latitude, longitude, dt, avg(value) AS reading
    FROM (SELECT DISTINCT * FROM parsed WHERE dt IS NOT NULL AND value IS NOT NULL)
    GROUP BY ALL
),
calendar AS (
    SELECT *, CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS calendar_month FROM readings
),
us_cities AS (SELECT DISTINCT upper(regexp_replace(City, '^\s+|\s+$', '', 'g')) AS city_key FROM temperatures WHERE Country = 'United States'),
normals AS (
    SELECT upper(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city_key, calendar_month, avg(reading) AS normal_temperature
    FROM calendar WHERE country = 'United States' AND year BETWEEN 1984 AND 2013 GROUP BY ALL
),
matched AS (SELECT p.port_code, p.city FROM ports p WHERE p.city IN (SELECT city_key FROM us_cities)),
counts AS (
    SELECT i94port, month((CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END)) AS m, count(DISTINCT cicid) AS n FROM arrivals WHERE year((CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END)) = 2016 GROUP BY ALL
)
SELECT m.port_code, CAST(g.calendar_month AS INTEGER) AS calendar_month, COALESCE(c.n, 0) AS arrivals, n.normal_temperature
FROM matched m CROSS JOIN (SELECT unnest(generate_series(1, 12)) AS calendar_month) g
LEFT JOIN counts c ON c.i94port = m.port_code AND c.m = g.calendar_month
LEFT JOIN normals n ON n.city_key = m.city AND n.calendar_month = g.calendar_month
