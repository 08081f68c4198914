-- uses: site_counts, site_leaders, points
SELECT *
FROM site_counts
JOIN site_leaders USING (round_no, contest, dept, site)
JOIN points USING (site)
WHERE round_no = 1 AND contest = 'gobernador'
