-- Reference SQL (DuckDB) over the input tables: scan_temperatures_csv
SELECT * FROM temperatures
