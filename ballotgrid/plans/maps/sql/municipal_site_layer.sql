-- uses: labelled_entries
WITH winners AS (
    SELECT
        bundle_id, ltrim(unit_code, '0') AS municipality,
        max(share, 2)[2] IS NOT DISTINCT FROM max(share) AS is_tied,
        if(is_tied, NULL, arg_max(party, share)) AS area_winner
    FROM bundle_shares
    WHERE unit_level = 'scope' AND share > 0
    GROUP BY bundle_id, municipality
)
SELECT
    e.* EXCLUDE (contest, winner, x, y),
    upper(trim(regexp_replace(strip_accents(coalesce(winner, area_winner)), '\s+', ' ', 'g'))) AS winner,
    area_winner, x, y, CASE is_tied WHEN true THEN 'tied_shares' WHEN false THEN 'shares' END AS winner_source
FROM labelled_entries e LEFT JOIN winners USING (bundle_id, municipality)
WHERE contest = 'alcalde'
