-- Reference SQL (DuckDB) over the input tables: check_references
WITH staged_fact_immigration AS (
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
staged_dim_immigration_personal AS (
WITH rows AS (
    SELECT DISTINCT (CASE WHEN NOT isnan(cicid) AND trunc(cicid) BETWEEN -9.2e18 AND 9.2e18 THEN CAST(trunc(cicid) AS BIGINT) END) AS cic_id, (CASE WHEN NOT isnan(i94cit) AND trunc(i94cit) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94cit) AS INTEGER) END) AS citizen_country, (CASE WHEN NOT isnan(i94res) AND trunc(i94res) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94res) AS INTEGER) END) AS residence_country,
           (CASE WHEN NOT isnan(biryear) AND trunc(biryear) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(biryear) AS INTEGER) END) AS birth_year, gender, insnum AS ins_num
    FROM arrivals
)
SELECT cic_id, citizen_country, residence_country, birth_year, gender, ins_num, row_number() OVER (ORDER BY cic_id NULLS FIRST, citizen_country NULLS FIRST, residence_country NULLS FIRST, birth_year NULLS FIRST, gender NULLS FIRST, ins_num NULLS FIRST) - 1 AS personal_id FROM rows
),
staged_dim_immigration_airline AS (
WITH rows AS (
    SELECT DISTINCT (CASE WHEN NOT isnan(cicid) AND trunc(cicid) BETWEEN -9.2e18 AND 9.2e18 THEN CAST(trunc(cicid) AS BIGINT) END) AS cic_id, airline, admnum, fltno AS flight_number, visatype AS visa_type FROM arrivals
)
SELECT cic_id, airline, admnum, flight_number, visa_type, row_number() OVER (ORDER BY cic_id NULLS FIRST, airline NULLS FIRST, admnum NULLS FIRST, flight_number NULLS FIRST, visa_type NULLS FIRST) - 1 AS airline_id FROM rows
),
staged_city_code AS (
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
staged_state_code AS (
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
staged_country_code AS (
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
)
SELECT 'fact_immigration' AS table_name, 'city_code' AS column_name, 'city_code' AS target_table, count(*) - count(city_code) AS null_rows,
       count(city_code) FILTER (WHERE city_code NOT IN (SELECT code FROM staged_city_code WHERE code IS NOT NULL)) AS orphan_rows,
       count(DISTINCT city_code) FILTER (WHERE city_code NOT IN (SELECT code FROM staged_city_code WHERE code IS NOT NULL)) AS orphan_values
FROM staged_fact_immigration
UNION ALL
SELECT 'fact_immigration' AS table_name, 'state_code' AS column_name, 'state_code' AS target_table, count(*) - count(state_code) AS null_rows,
       count(state_code) FILTER (WHERE state_code NOT IN (SELECT code FROM staged_state_code WHERE code IS NOT NULL)) AS orphan_rows,
       count(DISTINCT state_code) FILTER (WHERE state_code NOT IN (SELECT code FROM staged_state_code WHERE code IS NOT NULL)) AS orphan_values
FROM staged_fact_immigration
UNION ALL
SELECT 'dim_immigration_personal' AS table_name, 'citizen_country' AS column_name, 'country_code' AS target_table, count(*) - count(citizen_country) AS null_rows,
       count(citizen_country) FILTER (WHERE citizen_country NOT IN (SELECT (CASE WHEN regexp_full_match(trim(code), '\d+') THEN TRY_CAST(trim(code) AS BIGINT) END) FROM staged_country_code WHERE (CASE WHEN regexp_full_match(trim(code), '\d+') THEN TRY_CAST(trim(code) AS BIGINT) END) IS NOT NULL)) AS orphan_rows,
       count(DISTINCT citizen_country) FILTER (WHERE citizen_country NOT IN (SELECT (CASE WHEN regexp_full_match(trim(code), '\d+') THEN TRY_CAST(trim(code) AS BIGINT) END) FROM staged_country_code WHERE (CASE WHEN regexp_full_match(trim(code), '\d+') THEN TRY_CAST(trim(code) AS BIGINT) END) IS NOT NULL)) AS orphan_values
FROM staged_dim_immigration_personal
UNION ALL
SELECT 'dim_immigration_personal' AS table_name, 'residence_country' AS column_name, 'country_code' AS target_table, count(*) - count(residence_country) AS null_rows,
       count(residence_country) FILTER (WHERE residence_country NOT IN (SELECT (CASE WHEN regexp_full_match(trim(code), '\d+') THEN TRY_CAST(trim(code) AS BIGINT) END) FROM staged_country_code WHERE (CASE WHEN regexp_full_match(trim(code), '\d+') THEN TRY_CAST(trim(code) AS BIGINT) END) IS NOT NULL)) AS orphan_rows,
       count(DISTINCT residence_country) FILTER (WHERE residence_country NOT IN (SELECT (CASE WHEN regexp_full_match(trim(code), '\d+') THEN TRY_CAST(trim(code) AS BIGINT) END) FROM staged_country_code WHERE (CASE WHEN regexp_full_match(trim(code), '\d+') THEN TRY_CAST(trim(code) AS BIGINT) END) IS NOT NULL)) AS orphan_values
FROM staged_dim_immigration_personal
UNION ALL
SELECT 'fact_immigration' AS table_name, 'cic_id' AS column_name, 'dim_immigration_personal' AS target_table, count(*) - count(cic_id) AS null_rows,
       count(cic_id) FILTER (WHERE cic_id NOT IN (SELECT cic_id FROM staged_dim_immigration_personal WHERE cic_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT cic_id) FILTER (WHERE cic_id NOT IN (SELECT cic_id FROM staged_dim_immigration_personal WHERE cic_id IS NOT NULL)) AS orphan_values
FROM staged_fact_immigration
UNION ALL
SELECT 'fact_immigration' AS table_name, 'cic_id' AS column_name, 'dim_immigration_airline' AS target_table, count(*) - count(cic_id) AS null_rows,
       count(cic_id) FILTER (WHERE cic_id NOT IN (SELECT cic_id FROM staged_dim_immigration_airline WHERE cic_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT cic_id) FILTER (WHERE cic_id NOT IN (SELECT cic_id FROM staged_dim_immigration_airline WHERE cic_id IS NOT NULL)) AS orphan_values
FROM staged_fact_immigration
