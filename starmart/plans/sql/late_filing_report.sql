-- Reference SQL (DuckDB) over the input tables: late_filing_report
WITH rows AS (
    SELECT (CASE WHEN NOT isnan(i94yr) AND trunc(i94yr) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94yr) AS INTEGER) END) AS year, (CASE WHEN NOT isnan(i94mon) AND trunc(i94mon) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94mon) AS INTEGER) END) AS month, (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) AS arrival_date, (CASE WHEN regexp_full_match(dtadfile, '\d{8}') THEN TRY_CAST(substr(dtadfile, 1, 4) || '-' || substr(dtadfile, 5, 2) || '-' || substr(dtadfile, 7, 2) AS DATE) END) AS filed FROM arrivals
)
SELECT year, month, count(*) AS n_rows,
       count(*) FILTER (WHERE arrival_date IS NOT NULL AND (year(arrival_date) <> year OR month(arrival_date) <> month)) AS other_month_rows,
       count(*) FILTER (WHERE filed - arrival_date > 30) AS filed_late_rows
FROM rows GROUP BY year, month
