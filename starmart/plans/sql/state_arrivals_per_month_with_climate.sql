-- Reference SQL (DuckDB) over the input tables: state_arrivals_per_month_with_climate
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
