-- uses: scoped_sites
SELECT
    contest, party, share_sum,
    row_number() OVER (PARTITION BY contest ORDER BY round(share_sum, 9) DESC, first_seen, party)::INT AS party_rank
FROM (
    SELECT
        contest, party,
        coalesce(fsum(votes / nullif(valid_votes, 0)), 0) AS share_sum, min((dept, party_ord)) AS first_seen
    FROM site_votes SEMI JOIN scoped_sites USING (round_no, contest, dept, site)
    WHERE round_no = 1
    GROUP BY ALL
)
