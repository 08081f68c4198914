-- uses: runoff_sites, department_votes, governor_sites
WITH mapped_before AS (
    SELECT dept, site, round(x, 5) AS x, round(y, 5) AS y
    FROM governor_sites
    WHERE site_name IS NOT NULL AND valid_votes > 0
)
SELECT
    dept, site, municipality, site_name, s.valid_votes, blank_votes, null_votes, cast_votes, registered,
    coalesce(round(1e4 * s.valid_votes / nullif(cast_votes, 0)) / 1e4, 0) AS valid_rate,
    party AS scope_winner,
    coalesce(round(1e4 * votes / nullif(s.valid_votes, 0)) / 1e4, 0) AS scope_winner_share,
    x, y
FROM runoff_sites s
LEFT JOIN (FROM department_votes WHERE party_rank = 1 AND dept_votes > 0) USING (round_no, contest, dept)
LEFT JOIN site_votes USING (round_no, contest, dept, site, party)
LEFT JOIN mapped_before USING (dept, site)
