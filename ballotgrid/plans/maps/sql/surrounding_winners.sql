-- uses: area_entries, entry_shares
WITH by_area AS (
    SELECT contest, area_level, area_code, first(party ORDER BY weight DESC, party) AS in_area
    FROM (
        SELECT contest, area_level, area_code, party, sum(valid_votes * share) AS weight
        FROM area_entries JOIN entry_shares USING (bundle_id, site)
        GROUP BY ALL
    )
    WHERE weight > 0
    GROUP BY ALL
), by_department AS (
    SELECT bundle_id, ltrim(unit_code, '0') AS dept, first(party ORDER BY share DESC, party) AS in_department
    FROM bundle_shares
    WHERE unit_level = 'scope' AND share > 0
    GROUP BY ALL
)
SELECT
    bundle_id, site, area_level, contest, area_code, coalesce(in_area, in_department) AS area_winner,
    CASE WHEN in_area IS NOT NULL THEN 'area' WHEN in_department IS NOT NULL THEN 'department' END AS winner_source
FROM area_entries
LEFT JOIN by_area USING (contest, area_level, area_code)
LEFT JOIN by_department USING (bundle_id, dept)
