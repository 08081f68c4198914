-- uses: finalist_check
WITH ready AS (
    SELECT dept FROM finalist_check WHERE round_no = 1 GROUP BY dept HAVING bool_and(status = 'ok')
), stations AS (
    SELECT round_no, contest, dept, station, coalesce(sum(reported_valid), 0)::BIGINT AS reported_valid
    FROM turnout SEMI JOIN ready USING (dept)
    WHERE round_no = 1 AND contest = 'gobernador'
    GROUP BY ALL
), paired AS (
    SELECT
        dept, station, finalist_a, finalist_b, reported_valid,
        coalesce(sum(votes) FILTER (party = finalist_a), 0) AS a,
        coalesce(sum(votes) FILTER (party = finalist_b), 0) AS b
    FROM stations JOIN departments USING (dept) LEFT JOIN tallies USING (round_no, contest, dept, station)
    GROUP BY ALL
), projected AS (
    SELECT *, round_even(coalesce(
        reported_valid * b / nullif(a + b, 0),
        reported_valid * sum(b) OVER department / nullif(sum(a + b) OVER department, 0),
        reported_valid / 2
    ), 0)::BIGINT AS votes_b
    FROM paired
    WINDOW department AS (PARTITION BY dept)
)
SELECT dept, station, finalist_a, finalist_b, reported_valid, reported_valid - votes_b AS votes_a, votes_b
FROM projected
