-- uses: bundle_entries, entry_shares
WITH colors AS (
    SELECT
        upper(trim(regexp_replace(strip_accents(party), '\s+', ' ', 'g'))) AS normalised,
        first(color ORDER BY dept, party) AS color
    FROM party_labels
    WHERE color IS NOT NULL
    GROUP BY ALL
)
SELECT
    bundle_id, site, row_number() OVER (PARTITION BY bundle_id, site ORDER BY s.share DESC, member_no)::INT AS place,
    party, s.share::DOUBLE AS share, round(valid_votes * s.share)::BIGINT AS votes, coalesce(color, '#9E9E9E') AS color
FROM bundle_entries JOIN entry_shares s USING (bundle_id, site) LEFT JOIN colors USING (normalised)
