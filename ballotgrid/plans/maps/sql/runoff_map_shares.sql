-- uses: runoff_sites
SELECT
    dept, site, municipality, municipality[:3] AS province, registered, party, party_ord,
    upper(trim(regexp_replace(strip_accents(party), '\s+', ' ', 'g'))) AS normalised,
    round(1e4 * votes / s.valid_votes)::BIGINT AS points, s.valid_votes * points AS weight
FROM runoff_sites s JOIN site_votes USING (round_no, contest, dept, site)
WHERE municipality IS NOT NULL AND votes > 0 AND s.valid_votes > 0
