-- uses: count_lines
SELECT
    *,
    numbers[list_position(header, 'CodigoProvincia')] AS province_no,
    numbers[list_position(header, 'CodigoSeccion')] AS section_no,
    numbers[list_position(header, 'CodigoLocalidad')] AS locality,
    numbers[list_position(header, 'CodigoRecinto')] AS site_no,
    numbers[list_position(header, 'CodigoMesa')] AS station,
    locality || '.' || site_no AS site
FROM count_lines
WHERE depth = 2 AND line_no > 1 AND len(cells) = len(header)
    AND list_count([province_no, section_no, locality, site_no, station]) = 5
