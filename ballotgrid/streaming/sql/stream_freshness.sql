SELECT *, max(published_at) OVER (PARTITION BY round_no) AS round_published_at
FROM (
    SELECT
        round_no, dept, max(l.published_at) AS published_at, max(l.received_at) AS received_at,
        count(DISTINCT (l.published_at, l.received_at)) AS deliveries,
        deliveries - count(DISTINCT l.published_at) AS reissues,
        count(*) AS row_count,
        floor(max(epoch_us(l.received_at) - epoch_us(l.published_at)) / 1e6)::BIGINT AS max_delay_seconds
    FROM live_counts l
    GROUP BY round_no, dept
)
