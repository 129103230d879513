-- Reference SQL (DuckDB) over the input tables: port_day_outliers
WITH days AS (
    SELECT i94port AS port_code, (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) AS arrival_date, count(DISTINCT cicid) AS count
    FROM arrivals WHERE (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) IS NOT NULL GROUP BY ALL
),
stats AS (
    SELECT *, CAST(count(*) OVER (PARTITION BY port_code) AS HUGEINT) AS n,
           CAST(sum(count) OVER (PARTITION BY port_code) AS HUGEINT) AS s,
           CAST(sum(count * count) OVER (PARTITION BY port_code) AS HUGEINT) AS q
    FROM days
)
SELECT port_code, arrival_date, count, s / n AS mean, (count - s / n) / (sqrt(n * q - s * s) / n) AS z
FROM stats WHERE n * q - s * s > 0 AND (n * count - s) * (n * count - s) > 9 * (n * q - s * s)
