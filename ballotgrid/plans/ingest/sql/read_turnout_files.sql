-- uses: sound_lines, departments
SELECT
    file_path, line_no, round_no, dept, contest, site,
    dept || printf('%02d%02d', province_no, section_no) AS municipality,
    province_no, cells[list_position(header, 'NombreProvincia')] AS province_name,
    section_no, cells[list_position(header, 'NombreMunicipio')] AS municipality_name,
    locality, cells[list_position(header, 'NombreLocalidad')] AS locality_name,
    site_no, cells[list_position(header, 'NombreRecinto')] AS site_name,
    station, numbers[list_position(header, 'NumeroMesa')] AS station_no,
    numbers[list_position(header, 'InscritosHabilitados')] AS registered,
    numbers[list_position(header, 'VotoValido')] AS reported_valid,
    numbers[list_position(header, 'VotoBlanco')] AS blank_votes,
    numbers[list_position(header, 'VotoNulo')] AS null_votes,
    numbers[list_position(header, 'VotoEmitido')] AS cast_votes,
    numbers[list_position(header, 'VotoValidoReal')] AS real_valid,
    numbers[list_position(header, 'VotoEmitidoReal')] AS real_cast
FROM sound_lines
LEFT JOIN departments USING (dept_slug)
LEFT JOIN (SELECT contest, unnest([slug, alt_slug]) AS contest_slug FROM contests) USING (contest_slug)
WHERE file_name = 'participacion.csv'
