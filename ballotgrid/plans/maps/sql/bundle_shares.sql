WITH sections AS (
    SELECT
        bundle_id, contest, unnest(['site', 'scope']) AS unit_level,
        unnest(json_extract(if(json_valid(shares_json), shares_json, '{}'), ['recintos', 'scopes'])) AS maps
    FROM map_bundles
), units AS (
    SELECT * EXCLUDE (maps), unnest(json_keys(maps)) AS unit_code, unnest(json_extract(maps, '$.*')) AS shares
    FROM sections
)
SELECT
    * EXCLUDE (shares), unnest(json_keys(shares)) AS party, generate_subscripts(json_keys(shares), 1) AS member_no,
    try_cast(unnest(json_extract_string(shares, '$.*')) AS DECIMAL(12, 4)) AS share
FROM units
