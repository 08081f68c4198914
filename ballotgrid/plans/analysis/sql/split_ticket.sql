-- uses: site_counts, site_leaders
WITH sites AS (
    SELECT dept, site, municipality, mayor.winner <> council.winner AS is_split
    FROM (FROM site_counts JOIN site_leaders USING (round_no, contest, dept, site) WHERE contest = 'alcalde') mayor
    JOIN (FROM site_leaders WHERE contest = 'concejales') council USING (round_no, dept, site)
    WHERE round_no = 1 AND mayor.valid_votes > 0 AND council.valid_votes > 0
), cells AS (
    FROM sites JOIN site_votes USING (dept, site) WHERE round_no = 1 AND contest IN ('alcalde', 'concejales')
), winners AS (
    SELECT
        dept, municipality,
        arg_min(party, (-votes, party_ord, party)) FILTER (contest = 'alcalde') AS mayor_winner,
        arg_min(party, (-votes, party_ord, party)) FILTER (contest = 'concejales') AS council_winner
    FROM (SELECT dept, municipality, contest, party, sum(votes) AS votes, min(party_ord) AS party_ord
        FROM cells GROUP BY ALL)
    GROUP BY ALL
), gaps AS (
    SELECT dept, municipality, site, party, is_split, abs(sum(if(contest = 'alcalde', votes, -votes))) AS gap
    FROM cells
    GROUP BY ALL
)
SELECT
    dept, municipality, count(DISTINCT site) AS sites, mayor_winner, council_winner,
    count(DISTINCT site) FILTER (is_split) AS split_sites, sum(gap)::BIGINT AS vote_gap
FROM gaps JOIN winners USING (dept, municipality)
GROUP BY ALL
