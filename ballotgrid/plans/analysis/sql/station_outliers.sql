-- uses: turnout_rows
WITH rates AS (
    SELECT round_no, contest, dept, municipality, station,
        coalesce(sum(cast_votes), 0) / sum(registered) AS turnout_rate
    FROM turnout_rows
    GROUP BY ALL
    HAVING sum(registered) > 0
), centred AS (
    SELECT *, median(turnout_rate) OVER (PARTITION BY round_no, contest, dept, municipality) AS median_rate FROM rates
), scaled AS (
    SELECT *, median(abs(turnout_rate - median_rate)) OVER peers AS spread
    FROM centred
    WINDOW peers AS (PARTITION BY round_no, contest, dept, municipality)
    QUALIFY count(*) OVER peers >= 10
)
SELECT *, 0.6745 * (turnout_rate - median_rate) / nullif(spread, 0) AS score FROM scaled WHERE abs(score) > 3.5
