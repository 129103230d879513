-- Reference SQL (DuckDB) over the input tables: stream_first_filing_per_cicid
SELECT (CASE WHEN NOT isnan(cicid) AND trunc(cicid) BETWEEN -9.2e18 AND 9.2e18 THEN CAST(trunc(cicid) AS BIGINT) END) AS cic_id, min((CASE WHEN regexp_full_match(dtadfile, '\d{8}') THEN TRY_CAST(substr(dtadfile, 1, 4) || '-' || substr(dtadfile, 5, 2) || '-' || substr(dtadfile, 7, 2) AS DATE) END)) AS first_filed, count(DISTINCT (CASE WHEN regexp_full_match(dtadfile, '\d{8}') THEN TRY_CAST(substr(dtadfile, 1, 4) || '-' || substr(dtadfile, 5, 2) || '-' || substr(dtadfile, 7, 2) AS DATE) END)) AS n_filings
FROM arrivals GROUP BY 1
