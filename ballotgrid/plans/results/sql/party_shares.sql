-- uses: scoped_sites, scope_votes
SELECT contest, dept, unit_level, unit_code, party, votes, round(1e4 * votes / total) / 1e4 AS share
FROM (
    SELECT round_no, contest, dept, 'site' AS unit_level, site AS unit_code, party, votes, valid_votes AS total
    FROM site_votes SEMI JOIN scoped_sites USING (round_no, contest, dept, site)
    UNION ALL
    SELECT round_no, contest, dept, 'scope', scope, party, votes, scope_valid FROM scope_votes
)
WHERE round_no = 1 AND votes > 0 AND total > 0
