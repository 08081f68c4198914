-- uses: turnout_rows
WITH lines AS (
    SELECT
        round_no, contest, dept, station, nullif(first(site_name ORDER BY admin_rank), '') AS site_name,
        row_number() OVER (PARTITION BY round_no, contest, dept ORDER BY min(admin_rank)) AS station_rank
    FROM turnout_rows
    GROUP BY round_no, contest, dept, station
), parties AS (
    SELECT
        round_no, contest, dept, party,
        row_number() OVER (PARTITION BY round_no, contest, dept ORDER BY min(party_ord), party)::INT AS column_rank
    FROM tallies
    GROUP BY round_no, contest, dept, party
), cells AS (
    SELECT round_no, contest, dept, station, party, sum(votes)::BIGINT AS votes FROM tallies GROUP BY ALL
)
SELECT round_no, contest, dept, station, party, station_rank, column_rank, site_name, votes
FROM lines JOIN parties USING (round_no, contest, dept) LEFT JOIN cells USING (round_no, contest, dept, station, party)
