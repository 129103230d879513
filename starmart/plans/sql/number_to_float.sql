-- Reference SQL (DuckDB) over the input tables: number_to_float
SELECT admnum, CAST(admnum AS FLOAT) AS admnum_float FROM arrivals
