-- uses: two_way_projection
WITH votes AS (
    SELECT
        dept, sum(reported_valid)::BIGINT AS valid_votes, greatest(sum(votes_a), sum(votes_b), 0) AS most,
        CASE WHEN most = 0 THEN NULL WHEN most = sum(votes_a) THEN finalist_a ELSE finalist_b END AS winner
    FROM two_way_projection
    GROUP BY dept, finalist_a, finalist_b
), counts AS (
    SELECT dept, coalesce(sum(COLUMNS('^(blank_votes|null_votes|cast_votes|registered)$')), 0)::BIGINT AS '\1'
    FROM turnout
    WHERE round_no = 1 AND contest = 'gobernador'
    GROUP BY dept
)
SELECT
    dept, dept_name, winner, coalesce(round(1e4 * most / nullif(valid_votes, 0)) / 1e4, 0) AS winner_share,
    valid_votes, blank_votes, null_votes, cast_votes, registered,
    coalesce(round(1e4 * valid_votes / nullif(cast_votes, 0)) / 1e4, 0) AS valid_rate
FROM votes JOIN counts USING (dept) JOIN departments USING (dept)
