-- uses: departments
WITH expected AS (
    SELECT dept, unnest([1, 2]) AS round_no, finalist_ord, party
    FROM (SELECT dept, unnest([0, 1]) AS finalist_ord, unnest([finalist_a, finalist_b]) AS party FROM departments)
    WHERE party IS NOT NULL
), found AS (
    SELECT dept, round_no, party, coalesce(sum(votes), 0)::BIGINT AS votes, count(DISTINCT station) AS stations
    FROM tallies
    WHERE contest = 'gobernador'
    GROUP BY ALL
)
SELECT
    dept, round_no, finalist_ord, party AS finalist,
    CASE WHEN parties IS NULL THEN 'no_parties' WHEN votes IS NULL THEN 'missing' ELSE 'ok' END AS status,
    votes, stations
FROM expected
LEFT JOIN found USING (dept, round_no, party)
LEFT JOIN (SELECT dept, round_no, count(*) AS parties FROM found GROUP BY ALL) USING (dept, round_no)
