-- Reference SQL (DuckDB) over the input tables: race_share_per_city
WITH cities AS (
    SELECT regexp_replace(City, '^\s+|\s+$', '', 'g') AS city, StateCode AS state_code, max((CASE WHEN regexp_full_match(regexp_replace(TotalPopulation, '^\s+|\s+$', '', 'g'), '\d+') THEN TRY_CAST(regexp_replace(TotalPopulation, '^\s+|\s+$', '', 'g') AS BIGINT) END)) AS population,
           max((CASE WHEN regexp_full_match(regexp_replace(ForeignBorn, '^\s+|\s+$', '', 'g'), '\d+') THEN TRY_CAST(regexp_replace(ForeignBorn, '^\s+|\s+$', '', 'g') AS BIGINT) END)) AS foreign_born
    FROM demographics GROUP BY ALL
),
races AS (
    SELECT regexp_replace(City, '^\s+|\s+$', '', 'g') AS city, StateCode AS state_code, Race AS race, max((CASE WHEN regexp_full_match(regexp_replace(RaceCount, '^\s+|\s+$', '', 'g'), '\d+') THEN TRY_CAST(regexp_replace(RaceCount, '^\s+|\s+$', '', 'g') AS BIGINT) END)) AS persons
    FROM demographics GROUP BY ALL
)
SELECT r.city, r.state_code, r.race, r.persons, CASE WHEN c.population <> 0 THEN r.persons / c.population END AS share
FROM races r LEFT JOIN cities c ON r.city = c.city AND r.state_code IS NOT DISTINCT FROM c.state_code
