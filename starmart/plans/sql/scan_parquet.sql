-- Reference SQL (DuckDB) over the input tables: scan_parquet
SELECT * FROM arrivals
