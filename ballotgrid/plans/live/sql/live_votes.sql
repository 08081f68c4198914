-- uses: live_rows
SELECT * EXCLUDE (party_votes), unnest(party_votes, recursive := true), generate_subscripts(party_votes, 1) AS party_ord
FROM live_rows
