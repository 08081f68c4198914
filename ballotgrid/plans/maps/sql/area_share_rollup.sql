-- uses: area_turnout_rollup, entry_shares
SELECT
    contest, area_level, area_code, normalised AS party, round(weight)::BIGINT AS votes, weight / valid_votes AS share,
    row_number() OVER (PARTITION BY contest, area_level, area_code ORDER BY weight DESC, normalised)::INT AS party_rank
FROM (
    SELECT contest, area_level, area_code, normalised, sum(valid_votes * share) AS weight
    FROM area_entries JOIN entry_shares USING (bundle_id, site)
    WHERE voters >= 0
    GROUP BY ALL
) JOIN area_turnout_rollup USING (contest, area_level, area_code)
WHERE weight > 0 AND normalised <> ''
