-- uses: count_folders
WITH expected AS (
    SELECT *, unnest((SELECT list(contest) FROM contests)) AS contest
    FROM (SELECT *, unnest((SELECT list(dept) FROM departments)) AS dept
        FROM (SELECT DISTINCT batch, round_no FROM count_lines))
), chosen AS (
    SELECT DISTINCT ON (batch, round_no, dept, contest) *
    FROM count_folders JOIN (SELECT *, unnest([slug, alt_slug]) AS contest_slug FROM contests) USING (contest_slug)
    ORDER BY is_complete DESC, contest_slug = slug DESC
)
SELECT
    batch, round_no, dept, contest,
    CASE WHEN is_complete THEN 'complete' WHEN NOT is_complete THEN 'incomplete' ELSE 'missing' END AS status,
    if(is_complete, COLUMNS('^(contest_slug|turnout_lines|tally_lines)$'), NULL) AS '\1'
FROM expected LEFT JOIN chosen USING (batch, round_no, dept, contest)
