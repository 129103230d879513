-- Reference SQL (DuckDB) over the input tables: visit_mart
WITH fact AS (
WITH raw_visits AS (
    SELECT DISTINCT cicid, i94yr, i94mon, i94port, i94addr, arrdate, depdate, i94mode, i94visa FROM arrivals
),
visits AS (
    SELECT (CASE WHEN NOT isnan(cicid) AND trunc(cicid) BETWEEN -9.2e18 AND 9.2e18 THEN CAST(trunc(cicid) AS BIGINT) END) AS cic_id, (CASE WHEN NOT isnan(i94yr) AND trunc(i94yr) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94yr) AS INTEGER) END) AS year, (CASE WHEN NOT isnan(i94mon) AND trunc(i94mon) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94mon) AS INTEGER) END) AS month,
           i94port AS city_code, i94addr AS state_code,
           (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) AS arrival_date, (CASE WHEN NOT isnan(depdate) AND floor(depdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END) AS departure_date,
           (CASE WHEN NOT isnan(i94mode) AND trunc(i94mode) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94mode) AS INTEGER) END) AS mode, (CASE WHEN NOT isnan(i94visa) AND trunc(i94visa) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94visa) AS INTEGER) END) AS visa, 'United States' AS country, raw_visits.*
    FROM raw_visits
),
fact AS (
    SELECT cic_id, year, month, city_code, state_code, arrival_date, departure_date, mode, visa,
           row_number() OVER (ORDER BY cic_id NULLS FIRST, year NULLS FIRST, month NULLS FIRST, city_code NULLS FIRST,
               state_code NULLS FIRST, arrival_date NULLS FIRST, departure_date NULLS FIRST, mode NULLS FIRST,
               visa NULLS FIRST, country NULLS FIRST, cicid NULLS FIRST, i94yr NULLS FIRST, i94mon NULLS FIRST,
               i94port NULLS FIRST, i94addr NULLS FIRST, arrdate NULLS FIRST, depdate NULLS FIRST,
               i94mode NULLS FIRST, i94visa NULLS FIRST) - 1 AS immigration_id,
           country
    FROM visits
)
SELECT cic_id, year, month, city_code, state_code, arrival_date, departure_date, mode, visa, immigration_id, country FROM fact
),
city_code AS (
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
country_code AS (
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
)
SELECT code, country FROM country_code
),
countries AS (SELECT (CASE WHEN regexp_full_match(trim(code), '\d+') THEN TRY_CAST(trim(code) AS BIGINT) END) AS number, max(country) AS name FROM country_code GROUP BY number HAVING number IS NOT NULL),
personal AS (
    SELECT cic_id, CASE WHEN count(DISTINCT citizen_country) = 1 THEN max(citizen_country) END AS citizen_country, CASE WHEN count(DISTINCT residence_country) = 1 THEN max(residence_country) END AS residence_country, CASE WHEN count(DISTINCT birth_year) = 1 THEN max(birth_year) END AS birth_year, CASE WHEN count(DISTINCT gender) = 1 THEN max(gender) END AS gender
    FROM (
WITH rows AS (
    SELECT DISTINCT (CASE WHEN NOT isnan(cicid) AND trunc(cicid) BETWEEN -9.2e18 AND 9.2e18 THEN CAST(trunc(cicid) AS BIGINT) END) AS cic_id, (CASE WHEN NOT isnan(i94cit) AND trunc(i94cit) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94cit) AS INTEGER) END) AS citizen_country, (CASE WHEN NOT isnan(i94res) AND trunc(i94res) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94res) AS INTEGER) END) AS residence_country,
           (CASE WHEN NOT isnan(biryear) AND trunc(biryear) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(biryear) AS INTEGER) END) AS birth_year, gender, insnum AS ins_num
    FROM arrivals
)
SELECT cic_id, citizen_country, residence_country, birth_year, gender, ins_num, row_number() OVER (ORDER BY cic_id NULLS FIRST, citizen_country NULLS FIRST, residence_country NULLS FIRST, birth_year NULLS FIRST, gender NULLS FIRST, ins_num NULLS FIRST) - 1 AS personal_id FROM rows
    ) GROUP BY cic_id
),
flights AS (
    SELECT cic_id, CASE WHEN count(DISTINCT airline) = 1 THEN max(airline) END AS airline, CASE WHEN count(DISTINCT visa_type) = 1 THEN max(visa_type) END AS visa_type
    FROM (
WITH rows AS (
    SELECT DISTINCT (CASE WHEN NOT isnan(cicid) AND trunc(cicid) BETWEEN -9.2e18 AND 9.2e18 THEN CAST(trunc(cicid) AS BIGINT) END) AS cic_id, airline, admnum, fltno AS flight_number, visatype AS visa_type FROM arrivals
)
SELECT cic_id, airline, admnum, flight_number, visa_type, row_number() OVER (ORDER BY cic_id NULLS FIRST, airline NULLS FIRST, admnum NULLS FIRST, flight_number NULLS FIRST, visa_type NULLS FIRST) - 1 AS airline_id FROM rows
    ) GROUP BY cic_id
),
populations AS (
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
),
climate AS (
WITH counts AS (
    SELECT i94addr AS state_code, date_trunc('month', (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END))::DATE AS arrival_month, count(DISTINCT cicid) AS arrivals
    FROM arrivals GROUP BY ALL
),
cities AS (
    SELECT StateCode AS state_code, City, Latitude, Longitude, month, avg(value) AS reading FROM (
        SELECT DISTINCT StateCode, City, Latitude, Longitude, date_trunc('month', (CASE WHEN regexp_full_match(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}(-\d{1,2})?') THEN TRY_CAST(regexp_extract(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '^(\d{4})', 1) || '-' || lpad(regexp_extract(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '^\d{4}-(\d{1,2})', 1), 2, '0') || '-' || lpad(COALESCE(NULLIF(regexp_extract(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{1,2}-(\d{1,2})$', 1), ''), '1'), 2, '0') AS DATE) END))::DATE AS month,
               (CASE WHEN regexp_full_match(regexp_replace(AverageTemperature, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_replace(AverageTemperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS value
        FROM us_temperatures
    ) WHERE month IS NOT NULL AND value IS NOT NULL GROUP BY ALL
)
SELECT c.state_code, c.arrival_month, c.arrivals, count(t.reading) AS n_cities, avg(t.reading) AS mean_temperature
FROM counts c LEFT JOIN cities t ON t.state_code = c.state_code AND t.month = c.arrival_month
WHERE c.state_code IS NOT NULL AND c.arrival_month IS NOT NULL GROUP BY ALL
)
SELECT f.immigration_id, f.cic_id, f.arrival_date, f.departure_date, p.city AS port_name, s.state AS state_name,
       c.name AS citizen_country, r.name AS residence_country, t.birth_year, t.gender, l.airline, l.visa_type,
       n.total_population AS port_population, w.mean_temperature AS state_temperature
FROM fact f
LEFT JOIN personal t ON t.cic_id = f.cic_id
LEFT JOIN flights l ON l.cic_id = f.cic_id
LEFT JOIN city_code p ON p.code = f.city_code
LEFT JOIN state_code s ON s.code = f.state_code
LEFT JOIN countries c ON c.number = t.citizen_country
LEFT JOIN countries r ON r.number = t.residence_country
LEFT JOIN populations n ON n.port_code = f.city_code
LEFT JOIN climate w ON w.state_code = f.state_code AND w.arrival_month = date_trunc('month', f.arrival_date)
