-- Reference SQL (DuckDB) over the input tables: text_to_int
SELECT MalePopulation, FemalePopulation, NumberOfVeterans, ForeignBorn, (CASE WHEN regexp_full_match(regexp_replace(MalePopulation, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(MalePopulation, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(regexp_replace(MalePopulation, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END) AS MalePopulation_int, (CASE WHEN regexp_full_match(regexp_replace(FemalePopulation, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(FemalePopulation, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(regexp_replace(FemalePopulation, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END) AS FemalePopulation_int, (CASE WHEN regexp_full_match(regexp_replace(NumberOfVeterans, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(NumberOfVeterans, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(regexp_replace(NumberOfVeterans, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END) AS NumberOfVeterans_int, (CASE WHEN regexp_full_match(regexp_replace(ForeignBorn, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(regexp_extract(regexp_replace(ForeignBorn, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(regexp_replace(ForeignBorn, '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END) AS ForeignBorn_int FROM demographics
