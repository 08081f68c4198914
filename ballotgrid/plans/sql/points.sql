SELECT locality || '.' || site_no AS site, x, y
FROM site_points
WHERE isfinite(x) AND isfinite(y)
QUALIFY point_id = max(point_id) OVER (PARTITION BY locality, site_no)
