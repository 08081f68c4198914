-- uses: geo_layer_ingest, points
WITH updates AS (
    SELECT DISTINCT ON (asiento, recinto) asiento || '.' || recinto AS site, min_x AS new_x, min_y AS new_y
    FROM geo_layer_ingest
    WHERE layer_year = 2025 AND layer_name = 'recintos' AND geometry_type = 'Point' AND site IS NOT NULL
    ORDER BY page_id DESC, feature_no DESC
)
SELECT site, coalesce(new_x, p.x) AS x, coalesce(new_y, p.y) AS y, CASE
    WHEN p.x IS NULL THEN 'inserted'
    WHEN new_x IS NULL THEN 'kept'
    WHEN abs(new_x - p.x) < 1e-5 AND abs(new_y - p.y) < 1e-5 THEN 'confirmed'
    ELSE 'moved'
END AS outcome
FROM points p FULL JOIN updates USING (site)
