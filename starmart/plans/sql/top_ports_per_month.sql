-- Reference SQL (DuckDB) over the input tables: top_ports_per_month
WITH counts AS (
    SELECT date_trunc('month', (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END))::DATE AS arrival_month, i94port AS port_code, count(DISTINCT cicid) AS arrivals
    FROM arrivals GROUP BY ALL
)
SELECT arrival_month, CAST(rank AS INTEGER) AS rank, port_code, arrivals FROM (
    SELECT *, row_number() OVER (PARTITION BY arrival_month ORDER BY arrivals DESC, port_code) AS rank
    FROM counts WHERE arrival_month IS NOT NULL
) WHERE rank <= 10
