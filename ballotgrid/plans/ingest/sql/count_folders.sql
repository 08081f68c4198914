-- uses: count_lines, departments
SELECT
    batch, round_no, dept, dept_slug, contest_slug, count(DISTINCT file_name) = 2 AS is_complete,
    max(file_path) FILTER (file_name = 'participacion.csv') AS turnout_path,
    count(*) FILTER (line_no > 1 AND file_name = 'participacion.csv') AS turnout_lines,
    count(*) FILTER (line_no > 1 AND file_name = 'validos.csv') AS tally_lines
FROM count_lines JOIN departments USING (dept_slug)
WHERE depth = 2 AND file_name IN ('participacion.csv', 'validos.csv')
GROUP BY ALL
