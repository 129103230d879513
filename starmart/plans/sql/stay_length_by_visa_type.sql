-- Reference SQL (DuckDB) over the input tables: stay_length_by_visa_type
WITH records AS (SELECT DISTINCT * FROM arrivals),
stays AS (SELECT visatype AS visa_type, (CASE WHEN (arrdate IS NOT NULL AND NOT isnan(arrdate)) AND (depdate IS NOT NULL AND NOT isnan(depdate)) AND depdate >= arrdate THEN CAST(floor(depdate) - floor(arrdate) AS INTEGER) END) AS stay FROM records)
SELECT visa_type, count(*) AS n_records, count(stay) AS n_with_stay, avg(stay) AS avg_stay_days, max(stay) AS max_stay_days
FROM stays GROUP BY visa_type
