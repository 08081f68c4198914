-- uses: governor_sites
WITH ranked AS (
    SELECT
        dept, party, sum(votes)::BIGINT AS votes,
        row_number() OVER (PARTITION BY dept ORDER BY sum(votes) DESC, min(party_ord), party)::INT AS slot,
        slot <= CASE dept WHEN '2' THEN 8 WHEN '4' THEN 5 ELSE 3 END AS is_top
    FROM site_votes SEMI JOIN governor_sites USING (round_no, contest, dept, site)
    GROUP BY dept, party
)
SELECT dept, slot, party, votes, [party] AS members FROM ranked WHERE is_top
UNION ALL
SELECT
    dept, (count(*) FILTER (is_top) + 1)::INT, 'otros',
    coalesce(sum(votes) FILTER (NOT is_top), 0)::BIGINT, list(party) FILTER (NOT is_top)
FROM ranked
GROUP BY dept
