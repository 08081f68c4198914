SELECT *, try_cast(split_part(file_path, '/', 3) AS BIGINT) AS subprocess_id, [
    nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
    FOR cell IN regexp_extract_all('|' || line_text, '\|("(?:[^"]|"")*"|[^|]*)', 1)
] AS cells
FROM file_lines
WHERE regexp_full_match(file_path, 'history/[^/]+/[^/]+/votos_totales\.csv')
