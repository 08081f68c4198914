-- uses: scoped_sites, scope_votes, points
WITH winners AS (SELECT round_no, contest, dept, scope, party FROM scope_votes WHERE place = 1 AND votes > 0)
SELECT
    contest, dept, site, municipality, site_name, s.valid_votes, blank_votes, null_votes, cast_votes, registered,
    coalesce(round(1e4 * s.valid_votes / nullif(cast_votes, 0)) / 1e4, 0) AS valid_rate,
    party AS scope_winner,
    round(1e4 * coalesce(votes, 0) / s.valid_votes) / 1e4 AS scope_winner_share,
    x, y
FROM scoped_sites s
JOIN points USING (site)
LEFT JOIN winners USING (round_no, contest, dept, scope)
LEFT JOIN site_votes USING (round_no, contest, dept, site, party)
WHERE round_no = 1 AND s.valid_votes > 0 AND site_name IS NOT NULL
