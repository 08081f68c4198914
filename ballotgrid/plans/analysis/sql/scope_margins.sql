-- uses: scope_votes
WITH decided AS (
    SELECT
        round_no, contest, dept, scope,
        max(party) FILTER (place = 1) AS winner, max(party) FILTER (place = 2) AS runner_up,
        max(votes) - coalesce(max(votes) FILTER (place = 2), 0) AS margin_votes,
        margin_votes / sum(votes) AS margin
    FROM scope_votes
    WHERE votes > 0
    GROUP BY round_no, contest, dept, scope
)
SELECT
    decided.*, count(DISTINCT site) AS sites,
    count(*) FILTER (party = decided.winner AND votes = winner_votes) AS sites_carried
FROM decided
JOIN scoped_sites USING (round_no, contest, dept, scope)
JOIN site_leaders USING (round_no, contest, dept, site)
JOIN site_votes USING (round_no, contest, dept, site)
GROUP BY ALL
