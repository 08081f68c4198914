-- uses: live_votes
SELECT *, coalesce(round(1e4 * votes / nullif(sum(votes) OVER unit, 0)) / 1e4, 0) AS share
FROM (
    SELECT round_no, contest, dept, site, party, published_at, coalesce(sum(votes), 0)::BIGINT AS votes
    FROM live_votes
    WHERE age = 1
    GROUP BY ALL
)
WINDOW unit AS (PARTITION BY round_no, contest, dept, site)
QUALIFY party IS NOT NULL
