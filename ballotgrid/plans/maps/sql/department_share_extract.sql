-- uses: bundle_entries, bundle_shares, departments
WITH owned AS (
    SELECT s.*, dept
    FROM bundle_shares s JOIN bundle_entries e ON s.bundle_id = e.bundle_id AND unit_code = site
    WHERE unit_level = 'site'
    UNION ALL
    SELECT s.*, area_code[1]
    FROM bundle_shares s JOIN areas ON ltrim(unit_code, '0') = area_code
    WHERE unit_level = 'scope' AND area_level IN ('department', 'municipality')
)
SELECT bundle_id, unit_level, unit_code, party, contest, dept, share::DOUBLE AS share
FROM owned JOIN departments USING (dept)
