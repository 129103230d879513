-- Reference SQL (DuckDB) over the input tables: add_literal
SELECT cicid, i94yr, i94mon, i94port, i94addr, arrdate, depdate, i94mode, i94visa, 'United States' AS country FROM arrivals
