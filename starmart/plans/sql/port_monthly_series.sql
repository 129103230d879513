-- Reference SQL (DuckDB) over the input tables: port_monthly_series
WITH counts AS (
    SELECT i94port AS port_code, make_date(CAST(i94yr AS BIGINT), CAST(i94mon AS BIGINT), 1) AS month, CAST(sum(count) AS BIGINT) AS arrivals
    FROM arrivals_history WHERE i94yr < 2016 GROUP BY ALL
    UNION ALL
    SELECT i94port, month, count(DISTINCT cicid) FROM (SELECT i94port, cicid, date_trunc('month', (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END))::DATE AS month FROM arrivals)
    WHERE month >= DATE '2016-01-01' GROUP BY i94port, month
),
spans AS (SELECT port_code, min(month) AS first_month, (SELECT max(month) FROM counts) AS last_month FROM counts GROUP BY port_code),
months AS (
    SELECT port_code, first_month, CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans
),
filled AS (SELECT port_code, first_month, month, coalesce(arrivals, 0) AS arrivals FROM months LEFT JOIN counts USING (port_code, month))
SELECT m.port_code, m.month, m.arrivals, y.arrivals AS arrivals_year_before
FROM filled m LEFT JOIN filled y ON y.port_code = m.port_code AND y.month = m.month - INTERVAL 1 YEAR
