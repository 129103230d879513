-- Reference SQL (DuckDB) over the input tables: stream_arrivals_per_port_day
SELECT i94port AS port_code, (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) AS arrival_date, count(DISTINCT cicid) AS arrivals
FROM arrivals WHERE (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) IS NOT NULL GROUP BY ALL
