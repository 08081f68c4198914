-- uses: turnout_rows, departments
SELECT
    dept, municipality,
    arg_min(municipality_name, (contest_ord, admin_rank)) AS municipality_name,
    arg_min(contest, contest_ord) FILTER (t.municipality_name IS NOT NULL) AS name_contest,
    dept_name,
    count(DISTINCT contest)::INT AS contest_count,
    NOT bool_or(scope_level = 'municipality') AS names_only
FROM turnout_rows t
JOIN contests USING (contest)
LEFT JOIN departments USING (dept)
WHERE round_no = 1
GROUP BY dept, municipality, dept_name
