-- uses: sound_lines, party_headers
SELECT
    file_path, line_no, h.batch, h.round_no, h.dept_slug, h.contest_slug, station, site, party, party_ord,
    numbers[column_no] AS votes
FROM sound_lines JOIN party_headers h USING (file_path)
