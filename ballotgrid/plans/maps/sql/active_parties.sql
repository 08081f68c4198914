-- uses: department_share_extract
WITH lists AS (
    SELECT bundle_id, json_extract_string(if(json_valid(shares_json), shares_json, '{}'), '$.partidos[*]') AS parties
    FROM map_bundles
)
SELECT
    bundle_id, dept, party, contest,
    row_number() OVER (PARTITION BY bundle_id, dept ORDER BY min(list_position(parties, party)))::INT AS party_rank,
    bool_or(unit_level = 'site') AS at_site, bool_or(unit_level = 'scope') AS in_scope
FROM department_share_extract JOIN lists USING (bundle_id)
WHERE share > 0 AND list_contains(parties, party)
GROUP BY bundle_id, dept, party, contest
