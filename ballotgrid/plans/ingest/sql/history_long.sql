-- uses: history_cells
SELECT
    election_year, file_name AS subprocess, file_path, line_no, column_no,
    cells[list_position(header, 'Codigo PAIS')] AS pais,
    cells[list_position(header, 'Nombre PAIS')] AS pais_nombre,
    cells[list_position(header, 'Codigo DEPARTAMENTO')] AS departamento,
    cells[list_position(header, 'Nombre DEPARTAMENTO')] AS departamento_nombre,
    cells[list_position(header, 'Codigo PROVINCIA')] AS provincia,
    cells[list_position(header, 'Nombre PROVINCIA')] AS provincia_nombre,
    cells[list_position(header, 'Codigo MUNICIPIO')] AS municipio,
    cells[list_position(header, 'Nombre MUNICIPIO')] AS municipio_nombre,
    cells[list_position(header, 'Codigo CIRCUNSCRIPCION')] AS circunscripcion,
    cells[list_position(header, 'Nombre CIRCUNSCRIPCION')] AS circunscripcion_nombre,
    cells[list_position(header, 'Codigo RECINTO')] AS recinto,
    cells[list_position(header, 'Nombre RECINTO')] AS recinto_nombre,
    cells[list_position(header, 'Codigo MESA')] AS mesa,
    cells[list_position(header, 'Nombre MESA')] AS mesa_nombre,
    opcion, conteo
FROM history_cells
WHERE is_municipal AND is_option
