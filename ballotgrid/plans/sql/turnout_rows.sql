SELECT
    *,
    locality || '.' || site_no AS site,
    dept || printf('%02d', province_no) AS province,
    dept || printf('%02d%02d', province_no, section_no) AS municipality,
    row_number() OVER (
        ORDER BY province_no, province_name, section_no, municipality_name, locality, locality_name,
            site_no, site_name, station, station_no
    ) AS admin_rank
FROM turnout
