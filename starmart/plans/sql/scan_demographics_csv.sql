-- Reference SQL (DuckDB) over the input tables: scan_demographics_csv
SELECT * FROM demographics
