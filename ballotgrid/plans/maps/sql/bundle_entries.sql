WITH members AS (
    SELECT bundle_id, contest, unnest(json_keys(sites)) AS site, unnest(json_extract(sites, '$.*')) AS entry
    FROM (SELECT *, if(json_valid(sites_json), sites_json, '{}') AS sites FROM map_bundles)
), read AS (
    SELECT
        *, nullif(ltrim(entry ->> 'municipio', '0'), '') AS municipality,
        try_cast(coalesce(entry ->> 'habilitados', '0') AS DECIMAL(28, 8)) AS voters,
        [
            if(try_cast(text AS DOUBLE) >= 0, round(try_cast(text AS DECIMAL(28, 8)))::BIGINT, NULL)
            FOR text IN json_extract_string(entry,
                ['voto_valido', 'voto_blanco', 'voto_nulo', 'voto_emitido', 'habilitados'])
        ] AS clean
    FROM members
)
SELECT
    bundle_id, site, contest, entry ->> 'recinto' AS site_name,
    municipality, municipality[:3] AS province, municipality[1] AS dept,
    coalesce(clean[1], 0) AS valid_votes, clean[2] AS blank_votes, clean[3] AS null_votes,
    coalesce(clean[4], list_sum(clean[:3]), 0)::BIGINT AS cast_votes, clean[5] AS registered, voters,
    if(json_type(entry, 'x') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), (entry ->> 'x')::DOUBLE, NULL) AS x,
    if(json_type(entry, 'y') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), (entry ->> 'y')::DOUBLE, NULL) AS y
FROM read
