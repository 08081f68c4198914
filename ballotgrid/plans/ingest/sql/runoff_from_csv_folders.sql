-- uses: count_folders, read_turnout_files, read_tally_files
WITH folders AS (
    SELECT DISTINCT ON (batch, dept) *
    FROM count_folders
    WHERE round_no = 2 AND is_complete AND contest_slug IN ('gobernador-a', 'gobernador_a')
    ORDER BY contest_slug = 'gobernador-a' DESC
), parties AS (
    SELECT dept, party, coalesce(sum(votes), 0)::BIGINT AS votes, min(column_no) AS column_no
    FROM party_headers
    JOIN folders USING (batch, round_no, dept_slug, contest_slug)
    LEFT JOIN read_tally_files USING (file_path, party, party_ord)
    GROUP BY ALL
), counts AS (
    SELECT t.dept, sum(cast_votes)::BIGINT AS cast_votes, sum(registered)::BIGINT AS registered
    FROM read_turnout_files t JOIN folders ON file_path = turnout_path
    GROUP BY ALL
)
SELECT
    dept, party, votes,
    coalesce(round(1e4 * votes / nullif(sum(votes) OVER (PARTITION BY dept), 0)) / 1e4, 0) AS share,
    row_number() OVER (PARTITION BY dept ORDER BY votes DESC, column_no, party)::INT AS party_rank,
    coalesce(cast_votes, 0) AS cast_votes, coalesce(registered, 0) AS registered
FROM parties LEFT JOIN counts USING (dept)
