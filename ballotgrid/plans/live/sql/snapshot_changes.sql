-- uses: live_stations
WITH snapshots AS (SELECT DISTINCT round_no, contest, dept, age, published_at, received_at FROM live_stations),
changes AS (
    SELECT
        round_no, contest, dept, age,
        count(valid_votes) AS stations,
        count(*) FILTER (votes_before IS NULL) AS added,
        count(*) FILTER (valid_votes IS NULL) AS removed,
        count(*) FILTER (valid_votes <> votes_before) AS revised,
        sum(coalesce(valid_votes, 0) - coalesce(votes_before, 0))::BIGINT AS vote_change
    FROM live_stations
    FULL JOIN (SELECT round_no, contest, dept, station, age - 1 AS age, valid_votes AS votes_before FROM live_stations)
        USING (round_no, contest, dept, station, age)
    GROUP BY ALL
)
SELECT * EXCLUDE (age), EXISTS (
    FROM snapshots newer
    WHERE (newer.round_no, newer.contest, newer.dept) = (s.round_no, s.contest, s.dept)
        AND newer.published_at > s.published_at AND newer.received_at < s.received_at
) AS is_late
FROM snapshots s JOIN changes USING (round_no, contest, dept, age)
