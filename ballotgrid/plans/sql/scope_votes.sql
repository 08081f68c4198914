-- uses: scoped_sites, site_votes
SELECT
    *,
    sum(votes) OVER unit::BIGINT AS scope_valid,
    row_number() OVER (unit ORDER BY votes DESC, party_ord, party) AS place
FROM (
    SELECT round_no, contest, dept, scope, party, min(party_ord) AS party_ord, sum(votes)::BIGINT AS votes
    FROM scoped_sites JOIN site_votes USING (round_no, contest, dept, site)
    GROUP BY ALL
)
WINDOW unit AS (PARTITION BY round_no, contest, dept, scope)
