-- uses: site_votes, departments
SELECT
    contest, dept, site,
    coalesce(sum(votes) FILTER (round_no = 1 AND party = finalist_a), 0) AS a_1,
    coalesce(sum(votes) FILTER (round_no = 1 AND party = finalist_b), 0) AS b_1,
    coalesce(sum(votes) FILTER (round_no = 2 AND party = finalist_a), 0) AS a_2,
    coalesce(sum(votes) FILTER (round_no = 2 AND party = finalist_b), 0) AS b_2
FROM site_votes JOIN departments USING (dept)
WHERE contest = 'gobernador' AND finalist_a IS NOT NULL
GROUP BY ALL
