-- uses: bundle_shares
SELECT
    bundle_id, unit_code AS site, party, member_no, share,
    upper(trim(regexp_replace(strip_accents(party), '\s+', ' ', 'g'))) AS normalised
FROM bundle_shares
WHERE unit_level = 'site' AND share > 0
