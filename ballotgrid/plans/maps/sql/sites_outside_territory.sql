-- uses: decode_topology, site_counts, points
WITH sites AS (
    SELECT dept, site, municipality, x, y
    FROM site_counts JOIN points USING (site)
    WHERE round_no = 1 AND contest = 'gobernador'
), edges AS (
    SELECT
        feature_no, polygon_no, ring_no, municipality AS code,
        x AS x1, y AS y1, lead(x) OVER ring AS x2, lead(y) OVER ring AS y2
    FROM decode_topology
    WHERE doc_name = 'municipios'
    WINDOW ring AS (PARTITION BY feature_no, polygon_no, ring_no ORDER BY point_no)
), enclosing_rings AS (
    -- A ray going north crosses an enclosing ring an odd number of times.
    SELECT dept, site, feature_no, polygon_no, ring_no, code
    FROM sites JOIN edges ON x >= least(x1, x2) AND x < greatest(x1, x2)
    WHERE y < y1 + (x - x1) * (y2 - y1) / (x2 - x1)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
), enclosing AS (
    SELECT dept, site, feature_no, polygon_no, code FROM enclosing_rings GROUP BY ALL HAVING max(ring_no) = 1
)
SELECT sites.*, min(code) AS found_in
FROM sites LEFT JOIN enclosing USING (dept, site)
GROUP BY ALL
HAVING count(*) FILTER (code = municipality) = 0
