-- Reference SQL (DuckDB) over the input tables: distinct_rows
SELECT DISTINCT * FROM arrivals
