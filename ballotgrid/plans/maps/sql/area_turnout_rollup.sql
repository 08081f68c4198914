-- uses: area_entries
SELECT
    contest, area_level, area_code, count(*) AS entries,
    coalesce(sum(COLUMNS('^(valid_votes|blank_votes|null_votes|cast_votes)$')), 0)::BIGINT AS '\1',
    round(sum(voters))::BIGINT AS registered,
    sum(e.valid_votes) / nullif(sum(voters), 0) AS valid_per_registered
FROM area_entries e
WHERE area_code IS NOT NULL AND voters >= 0
GROUP BY contest, area_level, area_code
