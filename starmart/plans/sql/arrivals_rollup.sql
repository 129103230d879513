-- Reference SQL (DuckDB) over the input tables: arrivals_rollup
WITH raw_visits AS (
    SELECT DISTINCT cicid, i94yr, i94mon, i94port, i94addr, arrdate, depdate, i94mode, i94visa FROM arrivals
),
visits AS (
    SELECT (CASE WHEN NOT isnan(cicid) AND trunc(cicid) BETWEEN -9.2e18 AND 9.2e18 THEN CAST(trunc(cicid) AS BIGINT) END) AS cic_id, (CASE WHEN NOT isnan(i94yr) AND trunc(i94yr) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94yr) AS INTEGER) END) AS year, (CASE WHEN NOT isnan(i94mon) AND trunc(i94mon) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94mon) AS INTEGER) END) AS month,
           i94port AS city_code, i94addr AS state_code,
           (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) AS arrival_date, (CASE WHEN NOT isnan(depdate) AND floor(depdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END) AS departure_date,
           (CASE WHEN NOT isnan(i94mode) AND trunc(i94mode) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94mode) AS INTEGER) END) AS mode, (CASE WHEN NOT isnan(i94visa) AND trunc(i94visa) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94visa) AS INTEGER) END) AS visa, 'United States' AS country, raw_visits.*
    FROM raw_visits
)
SELECT CASE grouping(state_code, year, month) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS level,
       state_code, year, month, count(*) AS visits
FROM visits GROUP BY ROLLUP (state_code, year, month)
