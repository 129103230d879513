-- Reference SQL (DuckDB) over the input tables: city_temperature_trend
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
yearly AS (
    SELECT city, country, latitude, longitude, year, avg(reading) AS mean FROM calendar
    WHERE year BETWEEN 1900 AND 2012 GROUP BY ALL HAVING count(*) = 12
)
SELECT city, country, latitude, longitude, CAST(count(*) AS INTEGER) AS n_years, 10 * regr_slope(mean, year) AS slope_per_decade
FROM yearly GROUP BY ALL HAVING count(*) >= 30
