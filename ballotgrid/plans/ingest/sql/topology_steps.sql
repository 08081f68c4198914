-- uses: topology_shapes
WITH shapes AS (
    SELECT doc_name, feature_no, municipality, CASE shape ->> 'type'
        WHEN 'Polygon' THEN [(shape -> 'arcs')::INT[][]]
        WHEN 'MultiPolygon' THEN (shape -> 'arcs')::INT[][][]
    END AS parts
    FROM topology_shapes
),
polygons AS (SELECT * REPLACE (unnest(parts) AS parts), generate_subscripts(parts, 1)::INT AS polygon_no FROM shapes),
rings AS (SELECT * REPLACE (unnest(parts) AS parts), generate_subscripts(parts, 1)::INT AS ring_no FROM polygons),
steps AS (SELECT * EXCLUDE (parts), unnest(parts) AS signed, generate_subscripts(parts, 1) AS step FROM rings)
SELECT *, if(signed < 0, -signed - 1, signed) AS arc FROM steps
