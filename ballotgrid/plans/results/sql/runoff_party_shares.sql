-- uses: department_votes
SELECT dept, unit_level, unit_code, party, votes, round(1e4 * votes / total) / 1e4 AS share, party_rank
FROM (
    SELECT round_no, dept, 'site' AS unit_level, site AS unit_code, party, votes, valid_votes AS total, party_rank
    FROM site_votes JOIN department_votes USING (round_no, contest, dept, party)
    UNION ALL
    SELECT round_no, dept, 'scope', dept, party, dept_votes, dept_valid, party_rank FROM department_votes
)
WHERE round_no = 2 AND votes > 0 AND total > 0
