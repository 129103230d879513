-- Reference SQL (DuckDB) over the input tables: duplicate_cicid_conflicts
WITH per_id AS (
    SELECT cicid, count(*) AS n_rows, count(DISTINCT dtadfile) AS n_filing_dates FROM arrivals GROUP BY cicid
),
records AS (SELECT cicid, count(*) AS n_records FROM (SELECT DISTINCT * FROM arrivals) GROUP BY cicid)
SELECT (CASE WHEN NOT isnan(p.cicid) AND trunc(p.cicid) BETWEEN -9.2e18 AND 9.2e18 THEN CAST(trunc(p.cicid) AS BIGINT) END) AS cic_id, p.n_rows, r.n_records, p.n_filing_dates
FROM per_id p JOIN records r ON p.cicid = r.cicid WHERE r.n_records > 1
