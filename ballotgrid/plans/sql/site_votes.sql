SELECT
    *,
    sum(votes) OVER unit::BIGINT AS valid_votes,
    row_number() OVER (unit ORDER BY votes DESC, party_ord, party) AS site_place
FROM (
    SELECT
        round_no, contest, dept, locality || '.' || site_no AS site, party,
        min(party_ord) AS party_ord, coalesce(sum(votes), 0)::BIGINT AS votes, count(votes) > 0 AS on_ballot
    FROM tallies
    GROUP BY ALL
)
WINDOW unit AS (PARTITION BY round_no, contest, dept, site)
