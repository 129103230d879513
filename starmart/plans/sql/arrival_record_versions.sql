-- Reference SQL (DuckDB) over the input tables: arrival_record_versions
WITH filings AS (
    SELECT (CASE WHEN NOT isnan(cicid) AND trunc(cicid) BETWEEN -9.2e18 AND 9.2e18 THEN CAST(trunc(cicid) AS BIGINT) END) AS cic_id, (CASE WHEN NOT isnan(i94yr) AND trunc(i94yr) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94yr) AS INTEGER) END) AS year, (CASE WHEN NOT isnan(i94mon) AND trunc(i94mon) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94mon) AS INTEGER) END) AS month, i94port AS city_code,
           i94addr AS state_code, (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) AS arrival_date, (CASE WHEN NOT isnan(depdate) AND floor(depdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END) AS departure_date,
           (CASE WHEN NOT isnan(i94mode) AND trunc(i94mode) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94mode) AS INTEGER) END) AS mode, (CASE WHEN NOT isnan(i94visa) AND trunc(i94visa) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94visa) AS INTEGER) END) AS visa, (CASE WHEN regexp_full_match(dtadfile, '\d{8}') THEN TRY_CAST(substr(dtadfile, 1, 4) || '-' || substr(dtadfile, 5, 2) || '-' || substr(dtadfile, 7, 2) AS DATE) END) AS filed_date
    FROM arrivals
),
of_day AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY cic_id, filed_date ORDER BY arrival_date DESC NULLS LAST, departure_date DESC NULLS LAST, state_code DESC NULLS LAST, city_code DESC NULLS LAST, year DESC NULLS LAST, month DESC NULLS LAST, mode DESC NULLS LAST, visa DESC NULLS LAST) AS r
        FROM filings WHERE cic_id IS NOT NULL
    ) WHERE r = 1
),
numbered AS (
    SELECT *, row_number() OVER record AS n, lag(arrival_date) OVER record AS old_arrival_date, lag(departure_date) OVER record AS old_departure_date, lag(state_code) OVER record AS old_state_code, lag(city_code) OVER record AS old_city_code, lag(year) OVER record AS old_year, lag(month) OVER record AS old_month, lag(mode) OVER record AS old_mode, lag(visa) OVER record AS old_visa
    FROM of_day WINDOW record AS (PARTITION BY cic_id ORDER BY filed_date NULLS FIRST)
),
versions AS (
    SELECT * FROM numbered WHERE n = 1 OR arrival_date IS DISTINCT FROM old_arrival_date OR departure_date IS DISTINCT FROM old_departure_date OR state_code IS DISTINCT FROM old_state_code OR city_code IS DISTINCT FROM old_city_code OR year IS DISTINCT FROM old_year OR month IS DISTINCT FROM old_month OR mode IS DISTINCT FROM old_mode OR visa IS DISTINCT FROM old_visa
)
SELECT cic_id, year, month, city_code, state_code, arrival_date, departure_date, mode, visa, filed_date AS valid_from,
       lead(filed_date) OVER record AS valid_to, lead(n) OVER record IS NULL AS is_current
FROM versions WINDOW record AS (PARTITION BY cic_id ORDER BY filed_date NULLS FIRST)
