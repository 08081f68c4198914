SELECT
    *,
    locality || '.' || site_no AS site,
    dept || printf('%02d%02d', province_no, section_no) AS municipality,
    coalesce(list_sum([entry.votes FOR entry IN party_votes]), 0)::BIGINT AS valid_votes,
    dense_rank() OVER (PARTITION BY round_no, contest, dept ORDER BY published_at DESC, received_at DESC) AS age
FROM live_counts
