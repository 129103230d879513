-- Reference SQL (DuckDB) over the input tables: rename_columns
SELECT "cicid" AS cic_id, "i94yr" AS year, "i94mon" AS month, "i94cit", "i94res", "i94port" AS city_code, "arrdate" AS arrival_date, "i94mode" AS mode, "i94addr" AS state_code, "depdate" AS departure_date, "i94bir", "i94visa" AS visa, "count", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag", "biryear", "dtaddto", "gender", "insnum", "airline", "admnum", "fltno", "visatype" FROM arrivals
