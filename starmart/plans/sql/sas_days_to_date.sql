-- Reference SQL (DuckDB) over the input tables: sas_days_to_date
SELECT arrdate, depdate, (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) AS arrival_date, (CASE WHEN NOT isnan(depdate) AND floor(depdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END) AS departure_date FROM arrivals
