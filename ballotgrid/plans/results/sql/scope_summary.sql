-- uses: scoped_sites, scope_votes, departments
WITH counts AS (
    SELECT
        round_no, contest, dept, scope,
        sum(COLUMNS('^(valid_votes|blank_votes|null_votes|cast_votes|registered)$'))::BIGINT AS '\1'
    FROM scoped_sites
    WHERE round_no = 1
    GROUP BY ALL
)
SELECT
    contest, dept, scope, dept_name, party AS winner,
    if(valid_votes = 0, 0 * votes, round(1e4 * votes / valid_votes) / 1e4) AS winner_share,
    valid_votes, blank_votes, null_votes, cast_votes, registered,
    coalesce(round(1e4 * valid_votes / nullif(cast_votes, 0)) / 1e4, 0) AS valid_rate
FROM counts
LEFT JOIN (FROM scope_votes WHERE place = 1 AND votes > 0) USING (round_no, contest, dept, scope)
LEFT JOIN departments USING (dept)
