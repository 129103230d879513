-- Reference SQL (DuckDB) over the input tables: label_revision_changes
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
per_file AS (
    SELECT file_name, block, code, label FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name, block, code ORDER BY line_no DESC) AS r FROM entries
    ) WHERE r = 1
),
files AS (SELECT DISTINCT file_name FROM label_files),
pairs AS (
    SELECT * FROM (SELECT lag(file_name) OVER (ORDER BY file_name) AS from_file, file_name AS to_file FROM files)
    WHERE from_file IS NOT NULL
),
old_side AS (SELECT p.from_file, p.to_file, e.block, e.code, e.label AS old_label FROM pairs p JOIN per_file e ON e.file_name = p.from_file),
new_side AS (SELECT p.from_file, p.to_file, e.block, e.code, e.label AS new_label FROM pairs p JOIN per_file e ON e.file_name = p.to_file),
both_sides AS (
    SELECT COALESCE(o.from_file, n.from_file) AS from_file, COALESCE(o.to_file, n.to_file) AS to_file,
           COALESCE(o.block, n.block) AS block, COALESCE(o.code, n.code) AS code, o.old_label, n.new_label
    FROM old_side o FULL OUTER JOIN new_side n
      ON o.to_file = n.to_file AND o.block = n.block AND o.code = n.code
)
SELECT from_file, to_file, block, code,
       CASE WHEN old_label IS NULL THEN 'added' WHEN new_label IS NULL THEN 'removed' ELSE 'relabelled' END AS change,
       old_label, new_label
FROM both_sides WHERE old_label IS NULL OR new_label IS NULL OR old_label <> new_label
