-- uses: live_stations, live_votes
WITH issues AS (
    SELECT round_no, contest, dept, published_at, age, count(*) AS stations, sum(valid_votes)::BIGINT AS valid_votes
    FROM live_stations
    WHERE contest = 'gobernador'
    GROUP BY round_no, contest, dept, published_at, age
    QUALIFY age = min(age) OVER (PARTITION BY round_no, dept, published_at)
), leaders AS (
    SELECT round_no, contest, dept, age, arg_min(party, (-votes, party_ord, party)) AS leader, max(votes) AS votes
    FROM (SELECT round_no, contest, dept, age, party, sum(votes) AS votes, min(party_ord) AS party_ord
        FROM live_votes GROUP BY ALL)
    WHERE party IS NOT NULL AND votes > 0
    GROUP BY ALL
)
SELECT
    round_no, dept, published_at, stations, valid_votes, leader,
    if(valid_votes = 0, 0 * votes, round(1e4 * votes / valid_votes) / 1e4) AS leader_share,
    valid_votes - lag(valid_votes, 1, 0) OVER timeline AS new_votes,
    coalesce(leader <> lag(leader) OVER timeline, false) AS lead_changed
FROM issues LEFT JOIN leaders USING (round_no, contest, dept, age)
WINDOW timeline AS (PARTITION BY round_no, dept ORDER BY published_at)
