-- uses: count_lines
SELECT *, (row_number() OVER (PARTITION BY file_path ORDER BY column_no) - 1)::INT AS party_ord
FROM (
    SELECT
        file_path, batch, round_no, dept_slug, contest_slug,
        unnest(header) AS party, generate_subscripts(header, 1) AS column_no
    FROM count_lines
    WHERE depth = 2 AND line_no = 1 AND file_name = 'validos.csv'
)
WHERE party NOT IN (
    'CodigoProvincia', 'NombreProvincia', 'CodigoSeccion', 'NombreMunicipio', 'CodigoLocalidad',
    'NombreLocalidad', 'CodigoRecinto', 'NombreRecinto', 'CodigoMesa', 'NumeroMesa'
)
