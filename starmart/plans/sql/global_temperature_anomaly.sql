-- Reference SQL (DuckDB) over the input tables: global_temperature_anomaly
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
normals AS (
    SELECT city, country, latitude, longitude, calendar_month, avg(reading) AS normal FROM calendar
    WHERE year BETWEEN 1961 AND 1990 GROUP BY ALL HAVING count(*) >= 10
),
placed AS (
    SELECT dt, reading - normal AS anomaly, (CASE WHEN regexp_full_match(latitude, '(\d+(\.\d*)?|\.\d+)[NS]') THEN CAST(latitude[:-2] AS DOUBLE) * CASE WHEN latitude[-1] = 'S' THEN -1 ELSE 1 END END) AS lat,
           (CASE WHEN regexp_full_match(longitude, '(\d+(\.\d*)?|\.\d+)[EW]') THEN CAST(longitude[:-2] AS DOUBLE) * CASE WHEN longitude[-1] = 'W' THEN -1 ELSE 1 END END) AS lon
    FROM calendar JOIN normals USING (city, country, latitude, longitude, calendar_month)
),
cells AS (
    SELECT dt, floor(lat / 5) AS y, floor(lon / 5) AS x, avg(anomaly) AS anomaly, count(*) AS n FROM placed
    WHERE abs(lat) < 90 AND abs(lon) <= 180 GROUP BY ALL
)
SELECT dt AS month, sum(anomaly * cos(radians(5 * y + 2.5))) / sum(cos(radians(5 * y + 2.5))) AS anomaly, CAST(sum(n) AS BIGINT) AS n_series, count(*) AS n_cells
FROM cells GROUP BY dt
