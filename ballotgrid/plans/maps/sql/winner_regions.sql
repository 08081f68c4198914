-- uses: scoped_sites, topology_steps
WITH RECURSIVE winners AS (
    SELECT
        contest, municipality, max(votes) AS votes,
        upper(trim(regexp_replace(strip_accents(arg_min(party, (-votes, party_ord, party))), '\s+', ' ', 'g')))
            AS winner
    FROM (
        SELECT contest, municipality, party, sum(votes) AS votes, min(party_ord) AS party_ord
        FROM scoped_sites JOIN site_votes USING (round_no, contest, dept, site)
        WHERE round_no = 1
        GROUP BY ALL
    )
    WHERE votes > 0
    GROUP BY contest, municipality
), borders AS (
    SELECT DISTINCT contest, winner, municipality, arc
    FROM winners JOIN topology_steps USING (municipality)
    WHERE doc_name = 'municipios'
), neighbours AS (
    SELECT DISTINCT contest, one.municipality AS reached, other.municipality AS neighbour
    FROM borders one JOIN borders other USING (contest, winner, arc)
), reach AS (
    SELECT contest, municipality, municipality AS reached FROM winners
    UNION
    SELECT contest, municipality, neighbour FROM reach JOIN neighbours USING (contest, reached)
)
SELECT
    contest, municipality, winner, region_code,
    count(*) OVER region::INT AS region_size, sum(votes) OVER region::BIGINT AS region_votes
FROM winners
JOIN (SELECT contest, municipality, min(reached) AS region_code FROM reach GROUP BY ALL) USING (contest, municipality)
WINDOW region AS (PARTITION BY contest, region_code)
