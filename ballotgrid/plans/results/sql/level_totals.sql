-- uses: site_counts, site_votes
WITH placed AS (
    SELECT
        round_no, contest, votes,
        upper(trim(regexp_replace(strip_accents(party), '\s+', ' ', 'g'))) AS party,
        unnest(['municipality', 'province', 'department', 'country']) AS area_level,
        unnest([municipality, province, dept, '0']) AS area_code
    FROM site_votes JOIN site_counts USING (round_no, contest, dept, site)
)
SELECT *, round(1e4 * votes / nullif(sum(votes) OVER area, 0)) / 1e4 AS share
FROM (SELECT round_no, contest, area_level, area_code, party, sum(votes)::BIGINT AS votes FROM placed GROUP BY ALL)
WINDOW area AS (PARTITION BY round_no, contest, area_level, area_code)
