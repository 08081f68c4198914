-- uses: site_counts, site_leaders
SELECT
    round_no, contest, dept, site, municipality, site_name,
    coalesce(COLUMNS('^(valid_votes|blank_votes|null_votes|cast_votes|registered)$'), 0) AS '\1'
FROM site_counts FULL JOIN site_leaders USING (round_no, contest, dept, site)
WHERE round_no = 2 AND contest = 'gobernador'
