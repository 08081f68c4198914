-- uses: history_files, flatten_catalog
SELECT
    count(DISTINCT category_id) AS categories,
    count(DISTINCT process_id) AS processes,
    count(DISTINCT subprocess_id) AS subprocesses,
    (SELECT count(*) FROM flatten_catalog SEMI JOIN history_files USING (subprocess_id)) AS landed_subprocesses,
    (SELECT count(*) FROM history_files ANTI JOIN flatten_catalog USING (subprocess_id)) AS unlisted_files
FROM flatten_catalog
