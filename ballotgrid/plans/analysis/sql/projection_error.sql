-- uses: finalist_sites
WITH shares AS (
    SELECT
        dept, a_2 + b_2 AS weight, a_2 / weight AS actual,
        coalesce(a_1 / nullif(a_1 + b_1, 0), sum(a_1) OVER whole / nullif(sum(a_1 + b_1) OVER whole, 0), 0.5)
            AS projected
    FROM finalist_sites
    WINDOW whole AS (PARTITION BY dept)
)
SELECT
    dept, count(*) AS sites,
    sum(weight * projected) / sum(weight) AS projected_share,
    sum(weight * actual) / sum(weight) AS actual_share,
    sum(weight * abs(projected - actual)) / sum(weight) AS mean_error,
    count(*) FILTER (least(projected, actual) < 0.5 AND greatest(projected, actual) > 0.5) AS wrong_calls
FROM shares
WHERE weight > 0
GROUP BY dept
