-- Reference SQL (DuckDB) over the input tables: select_columns
SELECT cicid, i94yr, i94mon, i94port, i94addr, arrdate, depdate, i94mode, i94visa FROM arrivals
