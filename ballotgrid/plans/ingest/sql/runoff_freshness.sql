-- uses: timestamp_files, departments
WITH directories AS (
    SELECT DISTINCT batch, round_no, dept, dept_slug
    FROM count_lines JOIN departments USING (dept_slug) WHERE round_no = 2
), chosen AS (
    SELECT DISTINCT ON (batch, dept)
        batch, dept, stamp_text, published_at,
        if(t.dept_slug IS NULL, 3, 1) + (file_name = 'timestamp.txt')::INT AS priority
    FROM directories d JOIN timestamp_files t USING (batch, round_no)
    WHERE stamp_text <> '' AND (t.dept_slug IS NULL OR t.dept_slug = d.dept_slug)
    ORDER BY priority
)
SELECT batch, dept, priority, coalesce(stamp_text, '') AS stamp_text, published_at
FROM directories LEFT JOIN chosen USING (batch, dept)
