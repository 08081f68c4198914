-- uses: site_counts, site_leaders
SELECT
    round_no, contest, dept, site, municipality, municipality_name, site_name, stations, reported_valid,
    coalesce(valid_votes, 0) AS valid_votes, blank_votes, null_votes, cast_votes, registered,
    coalesce(round(1e4 * valid_votes / nullif(cast_votes, 0)) / 1e4, 0) AS valid_rate,
    coalesce(round(1e4 * blank_votes / nullif(cast_votes, 0)) / 1e4, 0) AS blank_rate,
    coalesce(round(1e4 * null_votes / nullif(cast_votes, 0)) / 1e4, 0) AS null_rate
FROM site_counts LEFT JOIN site_leaders USING (round_no, contest, dept, site)
