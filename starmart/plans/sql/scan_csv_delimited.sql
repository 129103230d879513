-- Reference SQL (DuckDB) over the input tables: scan_csv_delimited
SELECT * FROM demographics
