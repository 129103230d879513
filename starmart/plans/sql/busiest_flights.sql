-- Reference SQL (DuckDB) over the input tables: busiest_flights
WITH counts AS (
    SELECT airline, fltno AS flight_number, (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) AS arrival_date, count(DISTINCT cicid) AS arrivals
    FROM arrivals WHERE airline IS NOT NULL AND fltno IS NOT NULL AND (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) IS NOT NULL GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, airline, flight_number, arrival_date) AS INTEGER) AS rank,
       airline, flight_number, arrival_date, arrivals
FROM counts ORDER BY arrivals DESC, airline, flight_number, arrival_date LIMIT 20
