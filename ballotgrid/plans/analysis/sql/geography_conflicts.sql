-- uses: turnout_rows
WITH keys AS (
    SELECT
        site, count(DISTINCT dept)::INT AS departments, count(DISTINCT municipality)::INT AS municipalities,
        count(DISTINCT upper(trim(regexp_replace(strip_accents(site_name), '\s+', ' ', 'g'))))::INT AS site_names,
        max(dept) AS last_dept
    FROM turnout_rows
    GROUP BY site
), located AS (
    SELECT locality || '.' || site_no AS site, count(DISTINCT (x, y))::INT AS places
    FROM site_points
    WHERE isfinite(x) AND isfinite(y)
    GROUP BY ALL
)
SELECT site, departments, municipalities, site_names, coalesce(places, 0) AS locations, last_dept
FROM keys LEFT JOIN located USING (site)
WHERE greatest(departments, municipalities, site_names, locations) > 1
