-- Reference SQL (DuckDB) over the input tables: number_to_long
SELECT cicid, (CASE WHEN NOT isnan(cicid) AND trunc(cicid) BETWEEN -9.2e18 AND 9.2e18 THEN CAST(trunc(cicid) AS BIGINT) END) AS cic_id FROM arrivals
