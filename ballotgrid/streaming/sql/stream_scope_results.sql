-- uses: live_votes
WITH places AS (
    SELECT round_no, contest, dept, age, site, min(if(scope_level = 'municipality', municipality, dept)) AS scope
    FROM live_rows JOIN contests USING (contest)
    WHERE age = 1
    GROUP BY ALL
), counts AS (
    SELECT
        round_no, contest, dept, scope, published_at, count(DISTINCT station) AS stations,
        sum(valid_votes)::BIGINT AS valid_votes,
        coalesce(sum(cast_votes), 0)::BIGINT AS cast_votes, coalesce(sum(registered), 0)::BIGINT AS registered
    FROM live_rows JOIN places USING (round_no, contest, dept, age, site)
    GROUP BY ALL
), parties AS (
    SELECT round_no, contest, dept, scope, party, sum(votes) AS votes, min(party_ord) AS party_ord
    FROM live_votes JOIN places USING (round_no, contest, dept, age, site)
    GROUP BY ALL
), winners AS (
    SELECT round_no, contest, dept, scope, arg_min(party, (-votes, party_ord, party)) AS winner, max(votes) AS votes
    FROM parties
    WHERE party IS NOT NULL AND votes > 0
    GROUP BY ALL
)
SELECT counts.*, winner, if(valid_votes = 0, 0 * votes, round(1e4 * votes / valid_votes) / 1e4) AS winner_share
FROM counts LEFT JOIN winners USING (round_no, contest, dept, scope)
