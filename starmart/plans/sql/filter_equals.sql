-- Reference SQL (DuckDB) over the input tables: filter_equals
SELECT * FROM temperatures WHERE Country = 'United States'
