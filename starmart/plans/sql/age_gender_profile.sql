-- Reference SQL (DuckDB) over the input tables: age_gender_profile
SELECT CASE WHEN (CASE WHEN (i94yr IS NOT NULL AND NOT isnan(i94yr)) AND (biryear IS NOT NULL AND NOT isnan(biryear)) THEN CAST(trunc(i94yr - biryear) AS INTEGER) END) BETWEEN 0 AND 120 THEN CAST(floor((CASE WHEN (i94yr IS NOT NULL AND NOT isnan(i94yr)) AND (biryear IS NOT NULL AND NOT isnan(biryear)) THEN CAST(trunc(i94yr - biryear) AS INTEGER) END) / 10) * 10 AS INTEGER) END AS age_band,
       gender, count(DISTINCT cicid) AS arrivals
FROM arrivals GROUP BY ALL
