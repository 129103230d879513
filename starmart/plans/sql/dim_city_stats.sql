-- Reference SQL (DuckDB) over the input tables: dim_city_stats
WITH rows AS (
    SELECT DISTINCT City AS city, State AS state, (CASE WHEN regexp_full_match(regexp_replace(MedianAge, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_replace(MedianAge, '^\s+|\s+$', '', 'g') AS FLOAT) END) AS median_age,
           (CASE WHEN regexp_full_match(regexp_replace(AverageHouseholdSize, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_replace(AverageHouseholdSize, '^\s+|\s+$', '', 'g') AS FLOAT) END) AS avg_household_size
    FROM demographics
)
SELECT city, state, median_age, avg_household_size, row_number() OVER (ORDER BY city NULLS FIRST, state NULLS FIRST, median_age NULLS FIRST, avg_household_size NULLS FIRST) - 1 AS stat_id FROM rows
