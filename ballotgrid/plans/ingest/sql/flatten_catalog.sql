WITH categories AS (SELECT unnest(json_extract(body, '$[*]')) AS category FROM base_docs WHERE doc_name = 'catalog'),
processes AS (SELECT *, unnest(json_extract(category, '$.proceso_electorals[*]')) AS process FROM categories),
merged AS (
    SELECT json_merge_patch(category, process, unnest(json_extract(process, '$.sub_procesos[*]'))) AS fields
    FROM processes
)
SELECT
    (fields ->> 'id_sub_proceso')::BIGINT AS subprocess_id, fields ->> 'nom_sub_proceso' AS subprocess_name,
    (fields ->> 'id_proceso_electoral')::BIGINT AS process_id, fields ->> 'nombre_proceso_electoral' AS process_name,
    (fields ->> 'id_agrupacion_proceso')::BIGINT AS category_id, fields ->> 'nom_agrupacion_proceso' AS category_name,
    fields ->> 'estado' AS status,
    regexp_extract_all(process_name, '\S+')[-1] AS election_year,
    replace(lower(subprocess_name), ' ', '_') AS file_name,
    category_name IS NOT DISTINCT FROM 'Elecciones Municipales' AS is_municipal
FROM merged
