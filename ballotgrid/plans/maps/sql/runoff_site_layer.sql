-- uses: runoff_site_results, runoff_map_shares
WITH leaders AS (
    SELECT dept, site, first(party ORDER BY points DESC, party_ord, party) AS leader FROM runoff_map_shares GROUP BY ALL
), area_weights AS (
    SELECT code, party, sum(weight) AS weight
    FROM (SELECT unnest([province, municipality]) AS code, party, weight FROM runoff_map_shares)
    GROUP BY ALL
), area_leaders AS (
    SELECT code, first(party ORDER BY weight DESC, party) AS party FROM area_weights WHERE weight > 0 GROUP BY ALL
)
SELECT
    dept, site, municipality, greatest(valid_votes, 0) AS valid_votes, valid_rate, scope_winner, scope_winner_share,
    upper(trim(regexp_replace(strip_accents(coalesce(leader, p.party, scope_winner)), '\s+', ' ', 'g'))) AS winner,
    coalesce(p.party, scope_winner) AS province_winner, coalesce(m.party, scope_winner) AS municipality_winner, x, y
FROM runoff_site_results
LEFT JOIN leaders USING (dept, site)
LEFT JOIN area_leaders p ON p.code = municipality[:3]
LEFT JOIN area_leaders m ON m.code = municipality
WHERE municipality IS NOT NULL AND x IS NOT NULL
