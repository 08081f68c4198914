-- uses: history_files, flatten_catalog
WITH details AS (
    SELECT
        file_path,
        coalesce(array_to_string([lower(name[8:]) FOR name IN places IF name LIKE 'Codigo %'], ', '), '') AS levels,
        (len(header) - len(places))::INT AS option_columns, data_lines
    FROM history_files
    WHERE status IN ('ok', 'empty')
)
SELECT file_path, subprocess_id, subprocess_name, f.status, levels, option_columns, details.data_lines
FROM history_files f LEFT JOIN flatten_catalog USING (subprocess_id) LEFT JOIN details USING (file_path)
