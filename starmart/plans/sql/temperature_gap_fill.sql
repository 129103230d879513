-- Reference SQL (DuckDB) over the input tables: temperature_gap_fill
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
spans AS (
    SELECT city, country, latitude, longitude, min(dt) AS first_dt, max(dt) AS last_dt FROM readings GROUP BY ALL
),
months AS (
    SELECT city, country, latitude, longitude, CAST(unnest(generate_series(first_dt, last_dt, INTERVAL 1 MONTH)) AS DATE) AS dt FROM spans
),
gaps AS (
    SELECT m.* FROM months m ANTI JOIN readings r USING (city, country, latitude, longitude, dt)
),
bounds AS (
    SELECT g.city, g.country, g.latitude, g.longitude, g.dt,
           (SELECT max(r.dt) FROM readings r WHERE r.city = g.city AND r.country = g.country AND r.latitude = g.latitude AND r.longitude = g.longitude AND r.dt < g.dt) AS before_dt,
           (SELECT min(r.dt) FROM readings r WHERE r.city = g.city AND r.country = g.country AND r.latitude = g.latitude AND r.longitude = g.longitude AND r.dt > g.dt) AS after_dt
    FROM gaps g
)
SELECT b.city, b.country, b.latitude, b.longitude, b.dt,
       r0.reading + (r1.reading - r0.reading) * date_diff('month', b.before_dt, b.dt) / date_diff('month', b.before_dt, b.after_dt) AS avg_temperature
FROM bounds b
JOIN readings r0 ON r0.city = b.city AND r0.country = b.country AND r0.latitude = b.latitude AND r0.longitude = b.longitude AND r0.dt = b.before_dt
JOIN readings r1 ON r1.city = b.city AND r1.country = b.country AND r1.latitude = b.latitude AND r1.longitude = b.longitude AND r1.dt = b.after_dt
