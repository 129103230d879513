-- Reference SQL (DuckDB) over the input tables: temperature_series_coverage
WITH parsed AS (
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
raw AS (
    SELECT City AS city, Country AS country, Latitude AS latitude, Longitude AS longitude,
           date_trunc('month', (CASE WHEN regexp_full_match(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}(-\d{1,2})?') THEN TRY_CAST(regexp_extract(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '^(\d{4})', 1) || '-' || lpad(regexp_extract(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '^\d{4}-(\d{1,2})', 1), 2, '0') || '-' || lpad(COALESCE(NULLIF(regexp_extract(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{1,2}-(\d{1,2})$', 1), ''), '1'), 2, '0') AS DATE) END))::DATE AS month FROM temperatures
),
spans AS (
    SELECT city, country, latitude, longitude, count(*) AS n_rows, count(*) FILTER (WHERE month IS NULL) AS n_bad_dates,
           min(month) AS first_month, max(month) AS last_month
    FROM raw GROUP BY ALL
),
present AS (SELECT city, country, latitude, longitude, count(*) AS months_with_reading FROM readings GROUP BY ALL)
SELECT s.city, s.country, s.latitude, s.longitude, s.n_rows, s.n_bad_dates, s.first_month, s.last_month,
       COALESCE(p.months_with_reading, 0) AS months_with_reading,
       date_diff('month', s.first_month, s.last_month) + 1 - COALESCE(p.months_with_reading, 0) AS months_missing
FROM spans s LEFT JOIN present p USING (city, country, latitude, longitude)
