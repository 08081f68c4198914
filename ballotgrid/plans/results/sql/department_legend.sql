-- uses: governor_slots
SELECT
    dept, slot AS place, party, votes,
    coalesce(votes / nullif(sum(votes) OVER (PARTITION BY dept), 0), 0) AS share,
    if(party = 'otros', 'Otros partidos', coalesce(l.party_label, party)) AS party_label,
    if(party = 'otros' OR l.party_label IS NOT NULL, coalesce(candidate, 'Otros'), '') AS candidate,
    coalesce(color, '#b8b8b8') AS color, photo
FROM governor_slots LEFT JOIN party_labels l USING (dept, party)
