-- uses: department_votes, site_leaders
WITH named AS (
    SELECT dept, site, party, party_rank, coalesce(votes, 0) AS votes, s.valid_votes
    FROM site_leaders s
    JOIN department_votes USING (round_no, contest, dept)
    LEFT JOIN site_votes USING (round_no, contest, dept, site, party)
    WHERE round_no = 1 AND party_rank <= CASE dept WHEN '2' THEN 8 WHEN '4' THEN 5 ELSE 3 END
)
SELECT *, false AS is_pool FROM named
UNION ALL
SELECT dept, site, 'otros', NULL, (valid_votes - sum(votes))::BIGINT, valid_votes, true
FROM named
GROUP BY dept, site, valid_votes
