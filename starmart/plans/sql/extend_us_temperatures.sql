-- Reference SQL (DuckDB) over the input tables: extend_us_temperatures
WITH earlier AS (
    SELECT City AS city, Latitude AS latitude, Longitude AS longitude, month, avg(value) AS reading FROM (
        SELECT DISTINCT City, Latitude, Longitude, date_trunc('month', (CASE WHEN regexp_full_match(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}(-\d{1,2})?') THEN TRY_CAST(regexp_extract(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '^(\d{4})', 1) || '-' || lpad(regexp_extract(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '^\d{4}-(\d{1,2})', 1), 2, '0') || '-' || lpad(COALESCE(NULLIF(regexp_extract(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{1,2}-(\d{1,2})$', 1), ''), '1'), 2, '0') AS DATE) END))::DATE AS month,
               (CASE WHEN regexp_full_match(regexp_replace(AverageTemperature, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_replace(AverageTemperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS value
        FROM temperatures WHERE Country = 'United States'
    ) WHERE month IS NOT NULL AND value IS NOT NULL GROUP BY ALL
),
later AS (
    SELECT City AS city, Latitude AS latitude, Longitude AS longitude, month, avg(value) AS reading FROM (
        SELECT DISTINCT City, Latitude, Longitude, date_trunc('month', (CASE WHEN regexp_full_match(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}(-\d{1,2})?') THEN TRY_CAST(regexp_extract(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '^(\d{4})', 1) || '-' || lpad(regexp_extract(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '^\d{4}-(\d{1,2})', 1), 2, '0') || '-' || lpad(COALESCE(NULLIF(regexp_extract(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{1,2}-(\d{1,2})$', 1), ''), '1'), 2, '0') AS DATE) END))::DATE AS month,
               (CASE WHEN regexp_full_match(regexp_replace(AverageTemperature, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_replace(AverageTemperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS value
        FROM us_temperatures
    ) WHERE month IS NOT NULL AND value IS NOT NULL GROUP BY ALL
),
states AS (
    SELECT City AS city, Latitude AS latitude, Longitude AS longitude,
           CASE WHEN count(DISTINCT StateCode) = 1 THEN max(StateCode) END AS state_code
    FROM us_temperatures GROUP BY ALL
)
SELECT city, latitude, longitude, month, state_code, coalesce(l.reading, e.reading) AS temperature, l.reading IS NOT NULL AS is_later
FROM earlier e FULL JOIN later l USING (city, latitude, longitude, month) LEFT JOIN states USING (city, latitude, longitude)
