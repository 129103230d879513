-- Reference SQL (DuckDB) over the input tables: stream_validate_arrivals
WITH file_lines AS (
    SELECT file_name,
           CASE WHEN body = '' THEN []::VARCHAR[]
                ELSE string_split_regex(regexp_replace(body, '\r?\n$', ''), '\r?\n') END AS parts
    FROM label_files
),
lines AS (
    SELECT file_name, CAST(unnest(generate_series(1, len(parts))) AS INTEGER) AS line_no, unnest(parts) AS line
    FROM file_lines
),
marked AS (
    SELECT *,
           CASE WHEN regexp_matches(line, '(?i)^\s*value\s+[^\s;]')
                THEN regexp_extract(line, '(?i)^\s*value\s+([^\s;]+)', 1) END AS opens,
           regexp_replace(line, '\s+$', '', 'g') LIKE '%;' AS closes
    FROM lines
),
scoped AS (
    SELECT *,
           last_value(opens IGNORE NULLS) OVER upto AS block,
           max(CASE WHEN opens IS NOT NULL THEN line_no END) OVER upto AS opened_at,
           max(CASE WHEN closes THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS closed_at
    FROM marked
    WINDOW upto AS (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
entries AS (
    SELECT file_name, block, line_no,
           regexp_replace(regexp_replace(regexp_replace(split_part(line, '=', 1), '^\s+|\s+$', '', 'g'), '^''(.*)''$', '\1'), '^\s+|\s+$', '', 'g') AS code,
           replace(regexp_replace(regexp_extract(line, '=\s*''(.*)''\s*;?\s*$', 1), '^\s+|\s+$', '', 'g'), '''''', '''') AS label
    FROM scoped
    WHERE opened_at IS NOT NULL AND (closed_at IS NULL OR closed_at < opened_at)
      AND regexp_matches(line, '^[^=]*=\s*''.*''\s*;?\s*$')
),
city_code AS (
    SELECT code, label AS city FROM (
        SELECT code, label, row_number() OVER (PARTITION BY code ORDER BY file_name DESC, line_no DESC) AS r
        FROM entries WHERE block = '$i94prtl'
    ) WHERE r = 1
),
state_code AS (
    SELECT code, label AS state FROM (
        SELECT code, label, row_number() OVER (PARTITION BY code ORDER BY file_name DESC, line_no DESC) AS r
        FROM entries WHERE block = 'i94addrl'
    ) WHERE r = 1
),
flagged AS (
    SELECT a.cicid,
           list_filter([
               CASE WHEN NOT (a.cicid IS NOT NULL AND NOT isnan(a.cicid)) OR a.cicid <> floor(a.cicid) THEN 'cicid_not_whole' END,
               CASE WHEN NOT (a.arrdate IS NOT NULL AND NOT isnan(a.arrdate)) THEN 'arrdate_missing' END,
               CASE WHEN (a.arrdate IS NOT NULL AND NOT isnan(a.arrdate)) AND (a.depdate IS NOT NULL AND NOT isnan(a.depdate)) AND a.depdate < a.arrdate THEN 'depdate_before_arrdate' END,
               CASE WHEN a.i94port IS NULL OR a.i94port NOT IN (SELECT code FROM city_code WHERE code IS NOT NULL) THEN 'port_unknown' END,
               CASE WHEN a.i94addr IS NOT NULL AND a.i94addr NOT IN (SELECT code FROM state_code WHERE code IS NOT NULL) THEN 'state_unknown' END,
               CASE WHEN (a.biryear IS NOT NULL AND NOT isnan(a.biryear)) AND (a.biryear < 1900 OR ((a.i94yr IS NOT NULL AND NOT isnan(a.i94yr)) AND a.biryear > a.i94yr)) THEN 'birth_year_implausible' END
           ], lambda x: x IS NOT NULL) AS rules
    FROM arrivals a
),
rule_names(rule, pos) AS (VALUES ('cicid_not_whole', 1), ('arrdate_missing', 2), ('depdate_before_arrdate', 3),
    ('port_unknown', 4), ('state_unknown', 5), ('birth_year_implausible', 6)),
failures AS (SELECT cicid, unnest(rules) AS rule FROM flagged)
SELECT r.rule, CAST(count(f.rule) AS BIGINT) AS n_rows, CAST(count(DISTINCT f.cicid) AS BIGINT) AS n_records
FROM rule_names r LEFT JOIN failures f ON f.rule = r.rule
GROUP BY r.rule, r.pos
