-- Reference SQL (DuckDB) over the input tables: admission_number_narrowing
WITH vals AS (SELECT admnum, CAST(admnum AS FLOAT) AS narrow FROM arrivals WHERE (admnum IS NOT NULL AND NOT isnan(admnum))),
per_narrow AS (SELECT narrow, count(DISTINCT admnum) AS exact_values FROM vals GROUP BY narrow)
SELECT (SELECT count(DISTINCT admnum) FROM vals) AS distinct_exact,
       (SELECT count(*) FROM per_narrow) AS distinct_narrowed,
       (SELECT count(*) FROM vals JOIN per_narrow USING (narrow) WHERE exact_values > 1) AS rows_affected
