-- Reference SQL (DuckDB) over the input tables: number_to_int
SELECT i94yr, i94mon, i94cit, i94res, i94mode, i94visa, biryear, (CASE WHEN NOT isnan(i94yr) AND trunc(i94yr) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94yr) AS INTEGER) END) AS i94yr_int, (CASE WHEN NOT isnan(i94mon) AND trunc(i94mon) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94mon) AS INTEGER) END) AS i94mon_int, (CASE WHEN NOT isnan(i94cit) AND trunc(i94cit) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94cit) AS INTEGER) END) AS i94cit_int, (CASE WHEN NOT isnan(i94res) AND trunc(i94res) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94res) AS INTEGER) END) AS i94res_int, (CASE WHEN NOT isnan(i94mode) AND trunc(i94mode) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94mode) AS INTEGER) END) AS i94mode_int, (CASE WHEN NOT isnan(i94visa) AND trunc(i94visa) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94visa) AS INTEGER) END) AS i94visa_int, (CASE WHEN NOT isnan(biryear) AND trunc(biryear) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(biryear) AS INTEGER) END) AS biryear_int FROM arrivals
