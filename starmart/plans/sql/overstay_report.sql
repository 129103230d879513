-- Reference SQL (DuckDB) over the input tables: overstay_report
WITH rows AS (
    SELECT (CASE WHEN NOT isnan(cicid) AND trunc(cicid) BETWEEN -9.2e18 AND 9.2e18 THEN CAST(trunc(cicid) AS BIGINT) END) AS cic_id, visatype AS visa_type, (CASE WHEN regexp_full_match(dtaddto, '\d{8}') THEN TRY_CAST(substr(dtaddto, 5, 4) || '-' || substr(dtaddto, 1, 2) || '-' || substr(dtaddto, 3, 2) AS DATE) END) AS admitted_until, (CASE WHEN NOT isnan(depdate) AND floor(depdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END) AS departure_date
    FROM arrivals
),
scored AS (
    SELECT *, CASE WHEN departure_date > admitted_until THEN CAST(departure_date - admitted_until AS INTEGER)
                   WHEN departure_date IS NULL AND DATE '2017-03-31' > admitted_until
                        THEN CAST(DATE '2017-03-31' - admitted_until AS INTEGER) END AS days_over
    FROM rows WHERE admitted_until IS NOT NULL
)
SELECT DISTINCT cic_id, visa_type, admitted_until, departure_date, days_over FROM scored WHERE days_over IS NOT NULL
