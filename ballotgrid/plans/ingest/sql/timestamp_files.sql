-- uses: count_lines
SELECT
    batch, round_no, dept_slug, file_name, trim(line_text) AS stamp_text,
    try_strptime(replace(stamp_text[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S') AS published_at
FROM count_lines
WHERE depth <= 1 AND line_no = 1 AND file_name IN ('timestamp', 'timestamp.txt')
