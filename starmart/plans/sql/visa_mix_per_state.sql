-- Reference SQL (DuckDB) over the input tables: visa_mix_per_state
WITH pairs AS (
    SELECT i94addr AS state_code, (CASE WHEN NOT isnan(i94visa) AND trunc(i94visa) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(i94visa) AS INTEGER) END) AS visa, count(DISTINCT cicid) AS arrivals FROM arrivals GROUP BY ALL
),
states AS (SELECT i94addr AS state_code, count(DISTINCT cicid) AS n FROM arrivals GROUP BY ALL)
SELECT p.state_code, p.visa, p.arrivals, p.arrivals / s.n AS share
FROM pairs p JOIN states s ON p.state_code IS NOT DISTINCT FROM s.state_code
