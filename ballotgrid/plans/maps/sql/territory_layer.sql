-- uses: topology_shapes, area_share_rollup
WITH shapes AS (
    SELECT
        feature_no, 'territorio-' || municipality AS feature_id, 'gobernador' AS contest,
        unnest(['province', 'municipality']) AS area_level, unnest([municipality[:3], municipality]) AS area_code
    FROM topology_shapes
    WHERE doc_name = 'municipios'
)
SELECT
    area_level, feature_no, feature_id, area_code, area_name, registered, coalesce(valid_votes, 0) AS valid_votes,
    valid_per_registered, party AS winner, share AS winner_share
FROM shapes
JOIN (SELECT area_code, area_name FROM areas) USING (area_code)
LEFT JOIN area_turnout_rollup USING (contest, area_level, area_code)
LEFT JOIN (FROM area_share_rollup WHERE party_rank = 1) USING (contest, area_level, area_code)
