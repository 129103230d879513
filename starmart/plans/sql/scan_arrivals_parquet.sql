-- Reference SQL (DuckDB) over the input tables: scan_arrivals_parquet
SELECT * FROM arrivals
