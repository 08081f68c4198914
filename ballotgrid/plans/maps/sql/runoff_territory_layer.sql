-- uses: runoff_map_shares, topology_shapes
WITH shapes AS (
    SELECT
        feature_no, 'territorio-' || municipality AS feature_id,
        unnest(['province', 'municipality']) AS area_level, unnest([municipality[:3], municipality]) AS area_code
    FROM topology_shapes
    WHERE doc_name = 'municipios' AND municipality[1] IN (SELECT dept FROM runoff_sites s WHERE s.municipality NOTNULL)
), names AS (
    SELECT area_level, area_code, area_name FROM areas WHERE area_level = 'province'
    UNION ALL
    SELECT 'municipality', s.municipality, arg_min(municipality_name, admin_rank)
    FROM runoff_sites s JOIN turnout_rows USING (round_no, contest, dept, site)
    GROUP BY s.municipality
), counts AS (
    SELECT
        area_code, sum(registered)::BIGINT AS registered,
        sum(greatest(valid_votes, 0))::BIGINT AS valid, sum(greatest(cast_votes, 0))::BIGINT AS ballots
    FROM (SELECT *, unnest([municipality[:3], municipality]) AS area_code FROM runoff_sites WHERE registered >= 0)
    GROUP BY ALL
), leaders AS (
    SELECT area_code, normalised AS winner, sum(weight) AS total_weight
    FROM (SELECT *, unnest([province, municipality]) AS area_code FROM runoff_map_shares)
    WHERE registered >= 0 AND normalised <> '' AND weight > 0
    GROUP BY area_code, normalised
    QUALIFY row_number() OVER (PARTITION BY area_code ORDER BY total_weight DESC, normalised) = 1
)
SELECT
    area_level, feature_no, feature_id, area_code, area_name, registered,
    coalesce(valid, 0) AS valid_votes, coalesce(ballots, 0) AS cast_votes,
    valid / nullif(registered, 0) AS valid_per_registered, winner, total_weight / 1e4 / valid AS winner_share
FROM shapes
JOIN names USING (area_level, area_code)
LEFT JOIN counts USING (area_code)
LEFT JOIN leaders USING (area_code)
WHERE area_name IS NOT NULL
