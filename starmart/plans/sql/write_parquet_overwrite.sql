-- Reference SQL (DuckDB) over the input tables: write_parquet_overwrite
SELECT * FROM demographics
