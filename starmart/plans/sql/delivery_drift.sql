-- Reference SQL (DuckDB) over the input tables: delivery_drift
WITH delivered AS (
    SELECT * FROM (SELECT (CASE WHEN NOT isnan(i94yr) AND trunc(i94yr) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94yr) AS INTEGER) END) AS year, (CASE WHEN NOT isnan(i94mon) AND trunc(i94mon) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94mon) AS INTEGER) END) AS month, * FROM arrivals) WHERE year IS NOT NULL AND month IS NOT NULL
),
deliveries AS (SELECT year, month, row_number() OVER (ORDER BY year, month) AS d, count(*) AS n_rows FROM delivered GROUP BY year, month),
cells AS (
    SELECT year, month, 'i94cit' AS column_name, CASE WHEN NOT isnan(i94cit) THEN CAST(i94cit AS VARCHAR) END AS value FROM delivered
    UNION ALL
    SELECT year, month, 'i94res' AS column_name, CASE WHEN NOT isnan(i94res) THEN CAST(i94res AS VARCHAR) END AS value FROM delivered
    UNION ALL
    SELECT year, month, 'i94port' AS column_name, i94port AS value FROM delivered
    UNION ALL
    SELECT year, month, 'i94mode' AS column_name, CASE WHEN NOT isnan(i94mode) THEN CAST(i94mode AS VARCHAR) END AS value FROM delivered
    UNION ALL
    SELECT year, month, 'i94addr' AS column_name, i94addr AS value FROM delivered
    UNION ALL
    SELECT year, month, 'i94visa' AS column_name, CASE WHEN NOT isnan(i94visa) THEN CAST(i94visa AS VARCHAR) END AS value FROM delivered
    UNION ALL
    SELECT year, month, 'visapost' AS column_name, visapost AS value FROM delivered
    UNION ALL
    SELECT year, month, 'gender' AS column_name, gender AS value FROM delivered
    UNION ALL
    SELECT year, month, 'airline' AS column_name, airline AS value FROM delivered
    UNION ALL
    SELECT year, month, 'visatype' AS column_name, visatype AS value FROM delivered
),
shares AS (
    SELECT d, column_name, value, count(*) / any_value(n_rows) AS share FROM cells JOIN deliveries USING (year, month) GROUP BY d, column_name, value
),
pairs AS (
    SELECT coalesce(a.d, b.d + 1) AS d, coalesce(a.column_name, b.column_name) AS column_name, sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2 AS distance
    FROM shares a FULL JOIN shares b ON b.d + 1 = a.d AND b.column_name = a.column_name AND b.value IS NOT DISTINCT FROM a.value
    GROUP BY 1, 2
),
facts AS (
    SELECT d, column_name, coalesce(sum(share) FILTER (WHERE value IS NULL), 0) AS missing_share,
           count(*) FILTER (WHERE value IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM shares e WHERE e.d < s.d AND e.column_name = s.column_name AND e.value = s.value)) AS new_values
    FROM shares s GROUP BY d, column_name
)
SELECT year, month, column_name, n_rows, missing_share, new_values, distance
FROM deliveries JOIN facts USING (d) JOIN pairs USING (d, column_name) WHERE d > 1
