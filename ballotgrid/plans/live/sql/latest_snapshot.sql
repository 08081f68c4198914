-- uses: live_rows
SELECT round_no, contest, dept, station, published_at, received_at, site, municipality,
    registered, cast_votes, valid_votes
FROM live_rows
WHERE age = 1
