-- Reference SQL (DuckDB) over the input tables: dim_city_population
WITH rows AS (
    SELECT DISTINCT City AS city, State AS state, (CASE WHEN regexp_full_match(regexp_replace(MalePopulation, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(MalePopulation, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(regexp_replace(MalePopulation, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END) AS male_population,
           (CASE WHEN regexp_full_match(regexp_replace(FemalePopulation, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(FemalePopulation, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(regexp_replace(FemalePopulation, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END) AS female_population, (CASE WHEN regexp_full_match(regexp_replace(NumberOfVeterans, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(NumberOfVeterans, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(regexp_replace(NumberOfVeterans, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END) AS num_veterans,
           (CASE WHEN regexp_full_match(regexp_replace(ForeignBorn, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(ForeignBorn, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(regexp_replace(ForeignBorn, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END) AS foreign_born, Race AS race
    FROM demographics
)
SELECT city, state, male_population, female_population, num_veterans, foreign_born, race, row_number() OVER (ORDER BY city NULLS FIRST, state NULLS FIRST, male_population NULLS FIRST, female_population NULLS FIRST, num_veterans NULLS FIRST, foreign_born NULLS FIRST, race NULLS FIRST) - 1 AS population_id FROM rows
