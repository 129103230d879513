-- Reference SQL (DuckDB) over the input tables: overstay_rate_by_visa_type
WITH filings AS (
    SELECT cicid, (CASE WHEN regexp_full_match(dtadfile, '\d{8}') THEN TRY_CAST(substr(dtadfile, 1, 4) || '-' || substr(dtadfile, 5, 2) || '-' || substr(dtadfile, 7, 2) AS DATE) END) AS filed, (CASE WHEN NOT isnan(depdate) AND floor(depdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END) AS departed,
           (CASE WHEN regexp_full_match(dtaddto, '\d{8}') THEN TRY_CAST(substr(dtaddto, 5, 4) || '-' || substr(dtaddto, 1, 2) || '-' || substr(dtaddto, 3, 2) AS DATE) END) AS until, visatype AS visa_type, (CASE WHEN NOT isnan(i94cit) AND trunc(i94cit) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94cit) AS INTEGER) END) AS citizen_country
    FROM arrivals
),
latest AS (
    SELECT *, least(coalesce(departed, DATE '2017-03-31'), DATE '2017-03-31') > until AS over FROM (
        SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY filed DESC NULLS LAST, departed DESC NULLS LAST,
            until DESC NULLS LAST, visa_type DESC NULLS LAST, citizen_country DESC NULLS LAST) AS r
        FROM filings
    ) WHERE r = 1 AND until IS NOT NULL
)
SELECT visa_type, citizen_country, count(*) AS n_known, count(*) FILTER (WHERE over) AS n_overstayed,
       count(*) FILTER (WHERE over) / count(*) AS overstay_rate
FROM latest WHERE over OR departed <= DATE '2017-03-31' GROUP BY ALL
