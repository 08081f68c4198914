-- uses: count_folders, read_turnout_files, read_tally_files
WITH folders AS (
    FROM count_folders JOIN contests ON contest_slug = slug WHERE round_no = 1 AND is_complete
), sites AS (
    SELECT
        t.contest, t.dept, site, sum(cast_votes) AS cast_votes, sum(registered) AS registered,
        first(if(scope_level = 'municipality', municipality, t.dept)
            ORDER BY province_no, province_name, section_no) AS scope
    FROM read_turnout_files t JOIN folders ON file_path = turnout_path
    GROUP BY ALL
), parties AS (
    SELECT contest, dept, scope, party, coalesce(sum(votes), 0) AS votes, min(party_ord) AS party_ord
    FROM read_tally_files
    JOIN folders USING (batch, round_no, dept_slug, contest_slug)
    JOIN sites USING (contest, dept, site)
    GROUP BY ALL
), winners AS (
    SELECT
        contest, dept, scope, sum(votes)::BIGINT AS total, max(votes) FILTER (votes > 0) AS most,
        arg_min(party, (-votes, party_ord, party)) FILTER (votes > 0) AS winner
    FROM parties
    GROUP BY ALL
)
SELECT
    contest, dept, scope, count(*) AS sites, coalesce(total, 0) AS valid_votes,
    coalesce(sum(cast_votes), 0)::BIGINT AS cast_votes, coalesce(sum(registered), 0)::BIGINT AS registered,
    winner, if(total = 0, 0 * most, round(1e4 * most / total) / 1e4) AS winner_share
FROM sites LEFT JOIN winners USING (contest, dept, scope)
GROUP BY ALL
