-- uses: runoff_sites, department_votes, departments
WITH counts AS (
    SELECT
        round_no, dept, count(DISTINCT municipality) AS municipalities,
        sum(COLUMNS('^(valid_votes|blank_votes|null_votes|cast_votes|registered)$'))::BIGINT AS '\1'
    FROM runoff_sites
    GROUP BY ALL
)
SELECT
    dept, dept_name, party AS winner,
    coalesce(round(1e4 * dept_votes / nullif(valid_votes, 0)) / 1e4, 0) AS winner_share,
    valid_votes, blank_votes, null_votes, cast_votes, registered,
    coalesce(round(1e4 * valid_votes / nullif(cast_votes, 0)) / 1e4, 0) AS valid_rate,
    municipalities
FROM counts
LEFT JOIN (FROM department_votes WHERE party_rank = 1 AND dept_votes > 0) USING (round_no, dept)
LEFT JOIN departments USING (dept)
