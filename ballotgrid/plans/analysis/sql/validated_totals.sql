WITH reduced AS (SELECT *, count(*) AS copies FROM tallies GROUP BY ALL),
single_sheets AS (
    FROM (SELECT DISTINCT * FROM turnout) QUALIFY count(*) OVER (PARTITION BY round_no, contest, dept, station) = 1
), accepted AS (
    SELECT round_no, contest, dept, station, true AS is_accepted
    FROM single_sheets JOIN reduced USING (round_no, contest, dept, station)
    WHERE reported_valid >= 0 AND blank_votes >= 0 AND null_votes >= 0
        AND reported_valid + blank_votes + null_votes = cast_votes AND cast_votes <= registered
    GROUP BY round_no, contest, dept, station, reported_valid
    HAVING count(*) = count(DISTINCT party) AND coalesce(min(votes), 0) >= 0
        AND coalesce(sum(votes), 0) = reported_valid
)
SELECT
    round_no, contest, dept, party,
    coalesce(sum(votes * copies), 0)::BIGINT AS raw_votes,
    coalesce(sum(votes) FILTER (is_accepted), 0)::BIGINT AS accepted_votes,
    count(DISTINCT station) FILTER (is_accepted) AS accepted_stations,
    count(DISTINCT station) FILTER (is_accepted IS NULL) AS rejected_stations
FROM reduced LEFT JOIN accepted USING (round_no, contest, dept, station)
GROUP BY ALL
