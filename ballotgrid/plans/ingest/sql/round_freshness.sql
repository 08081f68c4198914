-- uses: timestamp_files, departments
SELECT
    *, max(published_at) OVER (PARTITION BY round_no) AS round_published_at,
    strftime(round_published_at, '%d/%m/%Y') AS date_text, strftime(round_published_at, '%H:%M') AS time_text
FROM (
    SELECT round_no, dept, max(published_at) AS published_at
    FROM timestamp_files JOIN departments USING (dept_slug)
    WHERE file_name = 'timestamp' AND published_at IS NOT NULL
    GROUP BY ALL
)
