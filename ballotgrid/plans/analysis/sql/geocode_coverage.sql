-- uses: site_counts, site_leaders, points
SELECT
    round_no, contest, dept,
    CASE
        WHEN c.registered IS NULL THEN 'no_turnout'
        WHEN l.valid_votes IS NULL THEN 'no_tallies'
        WHEN l.valid_votes <= 0 THEN 'no_votes'
        WHEN site_name IS NULL THEN 'no_name'
        WHEN x IS NULL THEN 'no_point'
        ELSE 'mapped'
    END AS status,
    count(*) AS sites,
    coalesce(sum(valid_votes), 0)::BIGINT AS valid_votes,
    coalesce(sum(registered), 0)::BIGINT AS registered
FROM site_counts c FULL JOIN site_leaders l USING (round_no, contest, dept, site) LEFT JOIN points USING (site)
GROUP BY ALL
