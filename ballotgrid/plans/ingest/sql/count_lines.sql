WITH split AS (
    SELECT *, string_split(file_path, '/') AS pieces, [
        nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS cells
    FROM file_lines
    WHERE file_path LIKE 'counts/%/%/%'
)
SELECT
    file_path, line_no, line_text, cells,
    [try_cast(regexp_extract(cell, '^(-?\d{1,18})(\.0)?$', 1) AS BIGINT) FOR cell IN cells] AS numbers,
    max(cells) FILTER (line_no = 1) OVER (PARTITION BY file_path) AS header,
    len(pieces) - 4 AS depth, pieces[2] AS batch, try_cast(pieces[3] AS INT) AS round_no,
    if(depth >= 1, pieces[4], NULL) AS dept_slug, if(depth = 2, pieces[5], NULL) AS contest_slug,
    pieces[-1] AS file_name
FROM split
