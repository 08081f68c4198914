-- uses: site_votes
SELECT
    round_no, contest, dept, site, party, party_ord, votes, valid_votes, on_ballot,
    CASE WHEN valid_votes <> 0 THEN round(1e4 * votes / valid_votes) / 1e4 WHEN round_no <> 1 THEN 0 END AS share
FROM site_votes
