-- uses: turnout_rows
SELECT
    round_no, contest, dept, site,
    arg_min(province, admin_rank) AS province,
    arg_min(municipality, admin_rank) AS municipality,
    arg_min(municipality_name, admin_rank) AS municipality_name,
    arg_min(site_name, admin_rank) AS site_name,
    count(DISTINCT station) AS stations,
    coalesce(sum(reported_valid), 0)::BIGINT AS reported_valid,
    coalesce(sum(blank_votes), 0)::BIGINT AS blank_votes,
    coalesce(sum(null_votes), 0)::BIGINT AS null_votes,
    coalesce(sum(cast_votes), 0)::BIGINT AS cast_votes,
    coalesce(sum(registered), 0)::BIGINT AS registered
FROM turnout_rows
GROUP BY ALL
