-- uses: site_votes
SELECT
    round_no, contest, dept, site, valid_votes,
    if(votes > 0, party, NULL) AS winner, if(votes > 0, votes, NULL) AS winner_votes
FROM site_votes
WHERE site_place = 1
