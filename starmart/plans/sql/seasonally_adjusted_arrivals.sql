-- Reference SQL (DuckDB) over the input tables: seasonally_adjusted_arrivals
WITH series AS (
WITH counts AS (
    SELECT i94port AS port_code, make_date(CAST(i94yr AS BIGINT), CAST(i94mon AS BIGINT), 1) AS month, CAST(sum(count) AS BIGINT) AS arrivals
    FROM arrivals_history WHERE i94yr < 2016 GROUP BY ALL
    UNION ALL
    SELECT i94port, month, count(DISTINCT cicid) FROM (SELECT i94port, cicid, date_trunc('month', (CASE WHEN NOT isnan(arrdate) AND floor(arrdate) BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END))::DATE AS month FROM arrivals)
    WHERE month >= DATE '2016-01-01' GROUP BY i94port, month
),
spans AS (SELECT port_code, min(month) AS first_month, (SELECT max(month) FROM counts) AS last_month FROM counts GROUP BY port_code),
months AS (
    SELECT port_code, first_month, CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans
),
filled AS (SELECT port_code, first_month, month, coalesce(arrivals, 0) AS arrivals FROM months LEFT JOIN counts USING (port_code, month))
SELECT m.port_code, m.month, m.arrivals, y.arrivals AS arrivals_year_before
FROM filled m LEFT JOIN filled y ON y.port_code = m.port_code AND y.month = m.month - INTERVAL 1 YEAR
),
trended AS (
    SELECT s.port_code, s.month, any_value(s.arrivals) AS arrivals,
           CASE WHEN count(o.month) = 13
                THEN sum(o.arrivals * CASE WHEN abs(datediff('month', s.month, o.month)) = 6 THEN 0.5 ELSE 1 END) / 12 END AS trend
    FROM series s JOIN series o ON o.port_code = s.port_code AND abs(datediff('month', s.month, o.month)) <= 6
    WHERE s.port_code IN (SELECT port_code FROM series GROUP BY port_code HAVING count(*) >= 36)
    GROUP BY s.port_code, s.month
),
means AS (
    SELECT port_code, month(month) AS m, avg(CASE WHEN trend > 0 THEN arrivals / trend END) AS mean_ratio FROM trended GROUP BY ALL
),
levels AS (SELECT port_code, CASE WHEN count(mean_ratio) = 12 AND avg(mean_ratio) > 0 THEN avg(mean_ratio) END AS level FROM means GROUP BY port_code)
SELECT t.port_code, t.month, t.arrivals, CAST(t.trend AS DOUBLE) AS trend, mean_ratio / level AS season,
       CASE WHEN mean_ratio / level > 0 THEN t.arrivals / (mean_ratio / level) END AS adjusted
FROM trended t JOIN means ON means.port_code = t.port_code AND m = month(t.month) JOIN levels ON levels.port_code = t.port_code
