-- Reference SQL (DuckDB) over the input tables: dim_immigration_personal
WITH rows AS (
    SELECT DISTINCT (CASE WHEN NOT isnan(cicid) AND trunc(cicid) BETWEEN -9.2e18 AND 9.2e18 THEN CAST(trunc(cicid) AS BIGINT) END) AS cic_id, (CASE WHEN NOT isnan(i94cit) AND trunc(i94cit) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94cit) AS INTEGER) END) AS citizen_country, (CASE WHEN NOT isnan(i94res) AND trunc(i94res) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94res) AS INTEGER) END) AS residence_country,
           (CASE WHEN NOT isnan(biryear) AND trunc(biryear) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(biryear) AS INTEGER) END) AS birth_year, gender, insnum AS ins_num
    FROM arrivals
)
SELECT cic_id, citizen_country, residence_country, birth_year, gender, ins_num, row_number() OVER (ORDER BY cic_id NULLS FIRST, citizen_country NULLS FIRST, residence_country NULLS FIRST, birth_year NULLS FIRST, gender NULLS FIRST, ins_num NULLS FIRST) - 1 AS personal_id FROM rows
