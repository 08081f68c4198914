-- uses: area_share_rollup
WITH shares AS (FROM area_share_rollup WHERE party = 'UNION ZAFREL'),
shown AS (
    SELECT *, unnest((SELECT list(DISTINCT contest) FROM map_bundles)) AS contest
    FROM (
        SELECT area_code AS municipality, unnest([
            'all', if(area_code[:3] = '201', 'province', NULL), if(area_code = '20101', 'municipality', NULL)
        ]) AS selection
        FROM areas
        WHERE area_level = 'municipality'
    )
    WHERE selection IS NOT NULL
)
SELECT selection, shown.contest, municipality,
    coalesce(m.share, 0) AS municipality_share, coalesce(p.share, 0) AS province_share
FROM shown
LEFT JOIN shares m ON m.contest = shown.contest AND m.area_level = 'municipality' AND m.area_code = municipality
LEFT JOIN shares p ON p.contest = shown.contest AND p.area_level = 'province' AND p.area_code = municipality[:3]
