-- uses: governor_sites, governor_slots
SELECT
    dept, site, slot, slots.party,
    coalesce(sum(v.votes) FILTER (list_contains(members, v.party)), 0)::BIGINT AS votes,
    winner, registered, site_name, municipality_name, round(x, 5) AS x, round(y, 5) AS y
FROM governor_sites
JOIN site_votes v USING (round_no, contest, dept, site)
JOIN governor_slots slots USING (dept)
GROUP BY ALL
