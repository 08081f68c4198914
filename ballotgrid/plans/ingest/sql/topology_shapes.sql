SELECT
    *,
    nullif(ltrim(shape ->> '$.properties.municipio', '0'), '') AS municipality,
    nullif(ltrim(shape ->> '$.properties.departamento', '0'), '') AS department
FROM (
    SELECT doc_name, generate_subscripts(shapes, 1)::INT AS feature_no, unnest(shapes) AS shape
    FROM (
        SELECT doc_name, json_extract(json_extract(body, '$.objects.*')[1], '$.geometries[*]') AS shapes
        FROM base_docs
        WHERE doc_kind = 'topology'
    )
)
