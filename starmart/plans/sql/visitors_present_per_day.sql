-- Reference SQL (DuckDB) over the input tables: visitors_present_per_day
WITH current_records AS (
WITH current_rows AS (
    SELECT (CASE WHEN NOT isnan(cicid) AND trunc(cicid) BETWEEN -9.2e18 AND 9.2e18 THEN CAST(trunc(cicid) AS BIGINT) END) AS cic_id, (CASE WHEN NOT isnan(i94yr) AND trunc(i94yr) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94yr) AS INTEGER) END) AS year, (CASE WHEN NOT isnan(i94mon) AND trunc(i94mon) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94mon) AS INTEGER) END) AS month, i94port AS city_code,
           i94addr AS state_code, (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) AS arrival_date, (CASE WHEN NOT isnan(depdate) AND floor(depdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END) AS departure_date,
           (CASE WHEN NOT isnan(i94mode) AND trunc(i94mode) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94mode) AS INTEGER) END) AS mode, (CASE WHEN NOT isnan(i94visa) AND trunc(i94visa) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94visa) AS INTEGER) END) AS visa, (CASE WHEN regexp_full_match(dtadfile, '\d{8}') THEN TRY_CAST(substr(dtadfile, 1, 4) || '-' || substr(dtadfile, 5, 2) || '-' || substr(dtadfile, 7, 2) AS DATE) END) AS filed_date
    FROM arrivals
)
SELECT cic_id, year, month, city_code, state_code, arrival_date, departure_date, mode, visa, filed_date FROM (
    SELECT *, row_number() OVER (PARTITION BY cic_id ORDER BY filed_date DESC NULLS LAST, arrival_date DESC NULLS LAST,
        departure_date DESC NULLS LAST, state_code DESC NULLS LAST, city_code DESC NULLS LAST, year DESC NULLS LAST,
        month DESC NULLS LAST, mode DESC NULLS LAST, visa DESC NULLS LAST) AS r
    FROM current_rows WHERE cic_id IS NOT NULL
) WHERE r = 1
),
days AS (
    SELECT state_code, CAST(DATE '2016-01-01' + CAST(i AS INTEGER) AS DATE) AS day
    FROM (SELECT DISTINCT state_code FROM current_records), range(366) AS t(i)
)
SELECT d.state_code, d.day, count(*) FILTER (WHERE c.departure_date >= d.day) AS present,
       count(*) FILTER (WHERE c.cic_id IS NOT NULL AND c.departure_date IS NULL) AS departure_unknown
FROM days d LEFT JOIN current_records c
  ON c.state_code IS NOT DISTINCT FROM d.state_code AND c.arrival_date <= d.day
 AND (c.departure_date IS NULL OR c.departure_date >= c.arrival_date)
GROUP BY d.state_code, d.day
