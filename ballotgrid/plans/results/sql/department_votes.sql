-- uses: site_votes
SELECT
    round_no, contest, dept, party, sum(votes)::BIGINT AS dept_votes,
    sum(sum(votes)) OVER race::BIGINT AS dept_valid,
    row_number() OVER (race ORDER BY sum(votes) DESC, min(party_ord), party)::INT AS party_rank
FROM site_votes
WHERE contest = 'gobernador'
GROUP BY round_no, contest, dept, party
WINDOW race AS (PARTITION BY round_no, dept)
