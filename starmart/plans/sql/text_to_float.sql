-- Reference SQL (DuckDB) over the input tables: text_to_float
SELECT MedianAge, AverageHouseholdSize, (CASE WHEN regexp_full_match(regexp_replace(MedianAge, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_replace(MedianAge, '^\s+|\s+$', '', 'g') AS FLOAT) END) AS MedianAge_float, (CASE WHEN regexp_full_match(regexp_replace(AverageHouseholdSize, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_replace(AverageHouseholdSize, '^\s+|\s+$', '', 'g') AS FLOAT) END) AS AverageHouseholdSize_float FROM demographics
