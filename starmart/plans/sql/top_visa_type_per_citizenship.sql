-- Reference SQL (DuckDB) over the input tables: top_visa_type_per_citizenship
WITH counts AS (
    SELECT (CASE WHEN NOT isnan(i94cit) AND trunc(i94cit) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94cit) AS INTEGER) END) AS citizen_country, visatype AS visa_type, count(DISTINCT cicid) AS arrivals
    FROM arrivals WHERE (CASE WHEN NOT isnan(i94cit) AND trunc(i94cit) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94cit) AS INTEGER) END) IS NOT NULL AND visatype IS NOT NULL GROUP BY ALL
)
SELECT citizen_country, visa_type, arrivals FROM (
    SELECT *, row_number() OVER (PARTITION BY citizen_country ORDER BY arrivals DESC, visa_type) AS r FROM counts
) WHERE r = 1
