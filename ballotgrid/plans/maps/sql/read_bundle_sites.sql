-- uses: bundle_entries
SELECT
    * EXCLUDE (voters, x, y),
    coalesce(blank_votes / nullif(cast_votes, 0), 0) AS blank_rate,
    coalesce(null_votes / nullif(cast_votes, 0), 0) AS null_rate,
    x, y
FROM bundle_entries
