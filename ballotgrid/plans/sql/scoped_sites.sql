-- uses: site_counts, site_leaders
SELECT
    site_counts.*,
    if(scope_level = 'municipality', municipality, dept) AS scope,
    coalesce(valid_votes, 0) AS valid_votes
FROM site_counts
JOIN contests USING (contest)
LEFT JOIN site_leaders USING (round_no, contest, dept, site)
