-- uses: compacted_votes
SELECT
    dept, site, row_number() OVER (PARTITION BY dept, site ORDER BY is_pool, votes DESC, party_rank)::INT AS place,
    party, votes, coalesce(votes / nullif(valid_votes, 0), 0) AS share,
    if(is_pool, 'Otros partidos', coalesce(l.party_label, party)) AS party_label,
    if(is_pool OR l.party_label IS NOT NULL, coalesce(candidate, 'Otros'), '') AS candidate,
    coalesce(color, '#b8b8b8') AS color, photo
FROM compacted_votes LEFT JOIN party_labels l USING (dept, party)
