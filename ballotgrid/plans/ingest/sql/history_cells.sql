-- uses: history_files, flatten_catalog
SELECT
    *, try_cast(regexp_extract(cells[column_no], '^(-?\d{1,18})(\.0)?$', 1) AS BIGINT) AS conteo,
    NOT list_contains(places, opcion) AS is_option,
    is_option AND opcion NOT IN ('VALIDOS', 'BLANCOS', 'NULOS', 'EMITIDOS', 'INSCRITOS') AS is_party
FROM (
    SELECT *, unnest(header) AS opcion, generate_subscripts(header, 1)::INT AS column_no
    FROM history_lines JOIN history_files USING (file_path, subprocess_id)
    WHERE status = 'ok' AND line_no > 1 AND line_text <> ''
) JOIN flatten_catalog USING (subprocess_id)
