-- Reference SQL (DuckDB) over the input tables: check_primary_key
WITH us AS (
    SELECT DISTINCT dt, AverageTemperature, AverageTemperatureUncertainty, City, Country
    FROM temperatures WHERE Country = 'United States'
),
temp_dim AS (
    SELECT (CASE WHEN regexp_full_match(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}(-\d{1,2})?') THEN TRY_CAST(regexp_extract(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '^(\d{4})', 1) || '-' || lpad(regexp_extract(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '^\d{4}-(\d{1,2})', 1), 2, '0') || '-' || lpad(COALESCE(NULLIF(regexp_extract(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{1,2}-(\d{1,2})$', 1), ''), '1'), 2, '0') AS DATE) END) AS dt, (CASE WHEN regexp_full_match(regexp_replace(AverageTemperature, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_replace(AverageTemperature, '^\s+|\s+$', '', 'g') AS FLOAT) END) AS avg_temperature,
           (CASE WHEN regexp_full_match(regexp_replace(AverageTemperatureUncertainty, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_replace(AverageTemperatureUncertainty, '^\s+|\s+$', '', 'g') AS FLOAT) END) AS avg_temperature_uncertainty, City AS city, Country AS country
    FROM us
)
SELECT dt, city, count(*) AS n_rows FROM temp_dim GROUP BY dt, city HAVING count(*) > 1
