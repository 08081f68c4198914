WITH pages AS (
    SELECT *, json_extract(if(json_valid(body), body, '{}'), '$.features[*]') AS features FROM geo_pages
), listed AS (
    SELECT layer_year, layer_name, page_id,
        generate_subscripts(features, 1)::INT AS feature_no, unnest(features) AS feature
    FROM pages
), shaped AS (
    SELECT *, feature ->> '$.geometry.type' AS geometry_type, CASE geometry_type
        WHEN 'Point' THEN [[(feature -> '$.geometry.coordinates')::DOUBLE[]]]
        WHEN 'Polygon' THEN (feature -> '$.geometry.coordinates')::DOUBLE[][][]
        WHEN 'MultiPolygon' THEN flatten((feature -> '$.geometry.coordinates')::DOUBLE[][][][])
    END AS lines
    FROM listed
)
SELECT
    layer_year, layer_name, page_id, feature_no,
    try_cast(feature ->> '$.properties.IdLoc' AS BIGINT) AS asiento,
    try_cast(feature ->> '$.properties.Reci' AS BIGINT) AS recinto,
    feature ->> '$.properties.C_UT' AS municipio, geometry_type,
    if(geometry_type <> 'Point', len(lines), 0)::INT AS rings, coalesce(len(flatten(lines)), 0)::INT AS positions,
    list_min([pair[1] FOR pair IN flatten(lines)]) AS min_x, list_min([pair[2] FOR pair IN flatten(lines)]) AS min_y,
    list_max([pair[1] FOR pair IN flatten(lines)]) AS max_x, list_max([pair[2] FOR pair IN flatten(lines)]) AS max_y
FROM shaped
