-- uses: live_rows
SELECT
    round_no, contest, dept, station, count(DISTINCT valid_votes)::INT AS versions,
    min(published_at) AS first_published_at,
    first(valid_votes ORDER BY published_at, received_at, valid_votes) AS first_valid,
    max(published_at) AS last_published_at,
    last(valid_votes ORDER BY published_at, received_at, valid_votes) AS last_valid,
    min(valid_votes) AS min_valid, max(valid_votes) AS max_valid
FROM live_rows
GROUP BY round_no, contest, dept, station
HAVING versions > 1
