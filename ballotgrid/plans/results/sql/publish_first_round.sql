-- uses: site_results
SELECT * EXCLUDE (dept, scope_winner, scope_winner_share)
FROM site_results
QUALIFY dept = max(dept) OVER (PARTITION BY contest, site)
