-- Reference SQL (DuckDB) over the input tables: sas_date_audit
SELECT 'arrdate' AS column_name, count(*) FILTER (WHERE arrdate IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(arrdate)) AS n_nan,
       count(*) FILTER (WHERE (arrdate IS NOT NULL AND NOT isnan(arrdate)) AND (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) IS NULL) AS n_out_of_range,
       count((CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END)) AS n_valid, min((CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END)) AS min_date, max((CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END)) AS max_date
FROM arrivals
UNION ALL
SELECT 'depdate' AS column_name, count(*) FILTER (WHERE depdate IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(depdate)) AS n_nan,
       count(*) FILTER (WHERE (depdate IS NOT NULL AND NOT isnan(depdate)) AND (CASE WHEN NOT isnan(depdate) AND floor(depdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END) IS NULL) AS n_out_of_range,
       count((CASE WHEN NOT isnan(depdate) AND floor(depdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END)) AS n_valid, min((CASE WHEN NOT isnan(depdate) AND floor(depdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END)) AS min_date, max((CASE WHEN NOT isnan(depdate) AND floor(depdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END)) AS max_date
FROM arrivals
