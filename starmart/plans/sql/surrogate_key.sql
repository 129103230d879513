-- Reference SQL (DuckDB) over the input tables: surrogate_key
WITH pairs AS (SELECT DISTINCT i94port AS port_code, i94addr AS state_code FROM arrivals)
SELECT port_code, state_code, row_number() OVER (ORDER BY port_code NULLS FIRST, state_code NULLS FIRST) - 1 AS pair_id FROM pairs
