-- uses: site_leaders
SELECT
    s.*,
    if(s.valid_votes = 0, 0 * winner_votes, round(1e4 * winner_votes / s.valid_votes) / 1e4) AS winner_share,
    count(*) FILTER (votes = winner_votes) > 1 AS is_tie
FROM site_leaders s JOIN site_votes USING (round_no, contest, dept, site)
GROUP BY ALL
