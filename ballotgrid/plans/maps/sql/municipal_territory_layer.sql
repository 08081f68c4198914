-- uses: topology_shapes, scope_summary
WITH shapes AS (
    SELECT
        feature_no, municipality AS scope, area_name,
        unnest((SELECT list(contest) FROM contests WHERE scope_level = 'municipality')) AS contest
    FROM topology_shapes JOIN areas ON municipality = area_code
    WHERE doc_name = 'municipios'
)
SELECT
    contest, feature_no, 'territorio-' || scope AS feature_id, scope AS municipality, area_name,
    coalesce(valid_votes, 0) AS valid_votes, coalesce(cast_votes, 0) AS cast_votes, registered, valid_rate,
    upper(trim(regexp_replace(strip_accents(winner), '\s+', ' ', 'g'))) AS winner, winner_share
FROM shapes LEFT JOIN scope_summary USING (contest, scope)
