-- Reference SQL (DuckDB) over the input tables: scan_csv
SELECT * FROM temperatures
