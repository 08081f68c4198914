-- uses: bundle_entries, entry_shares
WITH leaders AS (
    SELECT bundle_id, site, first(party ORDER BY share DESC, member_no) AS winner FROM entry_shares GROUP BY ALL
)
SELECT
    contest, bundle_id, site, site_name, municipality,
    (SELECT area_name FROM areas WHERE area_code = municipality) AS municipality_name,
    (SELECT area_name FROM areas WHERE area_code = province) AS province_name,
    (SELECT area_name FROM areas WHERE area_code = dept) AS dept_name,
    coalesce(registered, 0) AS registered, valid_votes, cast_votes,
    if(cast_votes = 0, 1, (cast_votes - valid_votes) / cast_votes) AS invalid_rate,
    winner, x, y
FROM bundle_entries LEFT JOIN leaders USING (bundle_id, site)
WHERE x IS NOT NULL AND y IS NOT NULL
