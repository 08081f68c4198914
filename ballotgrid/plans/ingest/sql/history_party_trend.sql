-- uses: history_cells
WITH counted AS (
    SELECT ltrim(cells[list_position(header, 'Codigo DEPARTAMENTO')], '0') AS dept, election_year, opcion, conteo
    FROM history_cells
    WHERE subprocess_name = 'Alcaldías' AND is_party
    UNION ALL
    SELECT dept, '2025', party, votes FROM tallies WHERE round_no = 1 AND contest = 'alcalde'
), shares AS (
    SELECT *, votes / sum(votes) OVER (PARTITION BY dept, election_year) AS share
    FROM (
        SELECT
            dept, election_year, upper(trim(regexp_replace(strip_accents(opcion), '\s+', ' ', 'g'))) AS party,
            sum(conteo)::BIGINT AS votes
        FROM counted
        GROUP BY ALL
    )
    WHERE dept <> '' AND votes > 0
), linked AS (
    SELECT *, (SELECT max(election_year) FROM shares e WHERE e.dept = s.dept AND e.election_year < s.election_year)
        AS previous_year
    FROM shares s
)
SELECT linked.*, if(previous_year IS NULL, NULL, coalesce(share_then, 0)) AS previous_share
FROM linked
LEFT JOIN (SELECT dept, party, election_year AS previous_year, share AS share_then FROM shares)
    USING (dept, party, previous_year)
