-- Reference SQL (DuckDB) over the input tables: demographics_state_summary
WITH cities AS (
    SELECT regexp_replace(City, '^\s+|\s+$', '', 'g') AS city, StateCode AS state_code, max((CASE WHEN regexp_full_match(regexp_replace(TotalPopulation, '^\s+|\s+$', '', 'g'), '\d+') THEN TRY_CAST(regexp_replace(TotalPopulation, '^\s+|\s+$', '', 'g') AS BIGINT) END)) AS population,
           max((CASE WHEN regexp_full_match(regexp_replace(ForeignBorn, '^\s+|\s+$', '', 'g'), '\d+') THEN TRY_CAST(regexp_replace(ForeignBorn, '^\s+|\s+$', '', 'g') AS BIGINT) END)) AS foreign_born
    FROM demographics GROUP BY ALL
)
SELECT state_code, count(*) AS n_cities, sum(population) AS population, sum(foreign_born) AS foreign_born,
       CASE WHEN sum(population) FILTER (WHERE foreign_born IS NOT NULL) <> 0
            THEN sum(foreign_born) / sum(population) FILTER (WHERE foreign_born IS NOT NULL) END AS foreign_born_share
FROM cities GROUP BY state_code
