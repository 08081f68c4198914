-- uses: topology_steps
WITH documents AS (
    SELECT
        doc_name, (body -> 'arcs')::DOUBLE[][][] AS arcs,
        (body -> '$.transform.scale')::DOUBLE[] AS scale, (body -> '$.transform.translate')::DOUBLE[] AS shift
    FROM base_docs
    WHERE doc_kind = 'topology'
), pairs AS (
    SELECT * EXCLUDE (path), len(path) AS last_no, generate_subscripts(path, 1) AS pair_no, unnest(path) AS pair
    FROM (SELECT * EXCLUDE (arcs), generate_subscripts(arcs, 1) - 1 AS arc, unnest(arcs) AS path FROM documents)
), positions AS (
    SELECT
        doc_name, arc, pair_no, last_no,
        if(scale IS NULL, pair[1], sum(pair[1]) OVER so_far * scale[1] + shift[1]) AS x,
        if(scale IS NULL, pair[2], sum(pair[2]) OVER so_far * scale[2] + shift[2]) AS y
    FROM pairs
    WINDOW so_far AS (PARTITION BY doc_name, arc ORDER BY pair_no)
)
SELECT doc_name, feature_no, polygon_no, ring_no, row_number() OVER ring::INT AS point_no, municipality, x, y
FROM topology_steps JOIN positions USING (doc_name, arc)
WHERE step = 1 OR pair_no <> if(signed < 0, last_no, 1)
WINDOW ring AS (PARTITION BY doc_name, feature_no, polygon_no, ring_no ORDER BY step, if(signed < 0, -pair_no, pair_no))
