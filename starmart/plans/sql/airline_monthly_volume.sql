-- Reference SQL (DuckDB) over the input tables: airline_monthly_volume
SELECT airline, date_trunc('month', (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END))::DATE AS arrival_month, count(DISTINCT cicid) AS arrivals, count(DISTINCT fltno) AS flights
FROM arrivals WHERE airline IS NOT NULL GROUP BY ALL
