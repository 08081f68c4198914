-- uses: compacted_votes
SELECT
    dept, site,
    first(party ORDER BY votes DESC, is_pool, party_rank) FILTER (votes > 0) AS compacted_winner,
    max(votes) FILTER (votes > 0) AS winner_votes,
    max(votes) FILTER (is_pool) AS other_votes
FROM compacted_votes
GROUP BY ALL
