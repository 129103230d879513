-- Reference SQL (DuckDB) over the input tables: date_month
SELECT dt, month((CASE WHEN regexp_full_match(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}(-\d{1,2})?') THEN TRY_CAST(regexp_extract(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '^(\d{4})', 1) || '-' || lpad(regexp_extract(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '^\d{4}-(\d{1,2})', 1), 2, '0') || '-' || lpad(COALESCE(NULLIF(regexp_extract(regexp_replace(dt, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{1,2}-(\d{1,2})$', 1), ''), '1'), 2, '0') AS DATE) END)) AS month FROM temperatures
