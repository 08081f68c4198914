-- uses: finalist_sites, site_counts
SELECT
    dept, one.municipality, count(*) AS sites,
    sum(a_1) / sum(a_1 + b_1) AS share_1, sum(a_2) / sum(a_2 + b_2) AS share_2, share_2 - share_1 AS swing,
    sum(one.cast_votes) / nullif(sum(one.registered), 0) AS turnout_1,
    sum(two.cast_votes) / nullif(sum(two.registered), 0) AS turnout_2,
    count(*) FILTER (a_1 > b_1 AND a_2 < b_2 OR a_1 < b_1 AND a_2 > b_2) AS flipped_sites
FROM finalist_sites
JOIN (FROM site_counts WHERE round_no = 1) one USING (contest, dept, site)
JOIN (FROM site_counts WHERE round_no = 2) two USING (contest, dept, site)
WHERE a_1 + b_1 > 0 AND a_2 + b_2 > 0
GROUP BY dept, one.municipality
