-- Reference SQL (DuckDB) over the input tables: port_month_over_month
WITH monthly AS (
    SELECT i94port AS port_code, date_trunc('month', (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END))::DATE AS arrival_month, count(DISTINCT cicid) AS arrivals
    FROM arrivals WHERE (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) IS NOT NULL GROUP BY ALL
)
SELECT m.port_code, m.arrival_month, m.arrivals, COALESCE(p.arrivals, 0) AS previous,
       CASE WHEN COALESCE(p.arrivals, 0) > 0 THEN (m.arrivals - p.arrivals) * 100.0 / p.arrivals END AS change_pct
FROM monthly m LEFT JOIN monthly p
  ON p.port_code = m.port_code AND p.arrival_month = CAST(m.arrival_month - INTERVAL 1 MONTH AS DATE)
