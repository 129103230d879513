-- Reference SQL (DuckDB) over the input tables: copy_column
SELECT cicid, i94yr, i94mon, i94port, i94addr, arrdate, depdate, i94mode, i94visa, i94addr AS state_code_partition FROM arrivals
