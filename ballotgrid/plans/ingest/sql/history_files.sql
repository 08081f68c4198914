-- uses: history_lines
WITH files AS (
    SELECT
        file_path, subprocess_id, max(cells) FILTER (line_no = 1) AS header, max(len(cells)) AS widest,
        count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines
    FROM history_lines
    GROUP BY ALL
), headed AS (
    SELECT *, [
        name FOR name IN header
        IF regexp_full_match(name,
            '(Codigo|Nombre) (PAIS|DEPARTAMENTO|PROVINCIA|MUNICIPIO|CIRCUNSCRIPCION|RECINTO|MESA)')
    ] AS places
    FROM files
)
SELECT *, CASE
    WHEN coalesce(len(places), 0) = 0 THEN 'no_place_column'
    WHEN widest > len(header) THEN 'long_line'
    WHEN data_lines = 0 THEN 'empty'
    ELSE 'ok'
END AS status
FROM headed
