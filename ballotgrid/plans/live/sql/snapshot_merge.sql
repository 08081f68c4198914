-- uses: live_stations
WITH earlier AS (
    FROM live_stations QUALIFY published_at < max(published_at) OVER (PARTITION BY round_no, contest, dept)
), stored AS (
    FROM earlier QUALIFY age = min(age) OVER (PARTITION BY round_no, contest, dept)
)
SELECT
    round_no, contest, dept, station,
    CASE
        WHEN stored.age IS NULL THEN 'inserted'
        WHEN newest.age IS NULL THEN 'deleted'
        WHEN stored.valid_votes <> newest.valid_votes OR stored.cast_votes <> newest.cast_votes THEN 'updated'
        ELSE 'unchanged'
    END AS outcome,
    stored.valid_votes AS old_valid, stored.cast_votes AS old_cast,
    newest.valid_votes AS new_valid, newest.cast_votes AS new_cast
FROM stored FULL JOIN (FROM live_stations WHERE age = 1) newest USING (round_no, contest, dept, station)
