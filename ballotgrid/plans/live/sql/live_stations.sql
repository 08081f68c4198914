-- uses: live_rows
SELECT
    round_no, contest, dept, published_at, received_at, age, station,
    sum(valid_votes)::BIGINT AS valid_votes, coalesce(sum(cast_votes), 0)::BIGINT AS cast_votes
FROM live_rows
GROUP BY ALL
