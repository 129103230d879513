-- Reference SQL (DuckDB) over the input tables: cumulative_arrivals_by_state
WITH daily AS (
    SELECT i94addr AS state_code, (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) AS arrival_date, count(DISTINCT cicid) AS arrivals
    FROM arrivals WHERE i94addr IS NOT NULL AND (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END) IS NOT NULL GROUP BY ALL
)
SELECT state_code, arrival_date, arrivals,
       CAST(sum(arrivals) OVER (PARTITION BY state_code ORDER BY arrival_date) AS BIGINT) AS cumulative_arrivals
FROM daily
