-- uses: live_votes
WITH shared AS (
    SELECT round_no, contest, dept, station FROM live_rows WHERE age = 1
    INTERSECT
    SELECT round_no, contest, dept, station FROM tallies
), cells AS (
    SELECT round_no, contest, dept, station, party, votes AS live, 0 AS stored FROM live_votes WHERE age = 1
    UNION ALL
    SELECT round_no, contest, dept, station, party, 0, votes FROM tallies
), sums AS (
    SELECT
        round_no, contest, dept, station, party,
        coalesce(sum(live), 0)::BIGINT AS live_votes, coalesce(sum(stored), 0)::BIGINT AS final_votes
    FROM cells JOIN shared USING (round_no, contest, dept, station)
    GROUP BY ALL
)
SELECT *, final_votes - live_votes AS difference FROM sums WHERE party IS NOT NULL AND difference <> 0
