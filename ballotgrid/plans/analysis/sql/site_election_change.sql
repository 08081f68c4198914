-- uses: bundle_entries, entry_shares, site_votes
WITH last_entries AS (
    SELECT contest, dept, site, max(bundle_id) AS bundle_id
    FROM bundle_entries SEMI JOIN entry_shares USING (bundle_id, site)
    GROUP BY ALL
), compared AS (
    SELECT DISTINCT contest, dept, site, bundle_id, valid_votes
    FROM last_entries JOIN site_votes USING (contest, dept, site)
    WHERE round_no = 1 AND valid_votes > 0
), figures AS (
    SELECT c.*, normalised AS party, share AS earlier, 0 AS present
    FROM compared c JOIN entry_shares USING (bundle_id, site)
    UNION ALL
    SELECT c.*, upper(trim(regexp_replace(strip_accents(party), '\s+', ' ', 'g'))), 0, votes
    FROM compared c JOIN site_votes USING (contest, dept, site)
    WHERE round_no = 1
), parties AS (
    SELECT contest, dept, site, party, valid_votes, sum(earlier) AS before, sum(present)::BIGINT AS votes
    FROM figures
    GROUP BY ALL
)
SELECT
    contest, dept, site, party, before::DOUBLE AS earlier_share, votes,
    round(1e4 * votes / valid_votes) / 1e4 AS share, share - earlier_share AS swing,
    [NULL, 'lost', 'gained', 'held'][
        1 + (before > coalesce((max(before, 2) OVER unit)[2], 0))::INT
        + 2 * (votes > coalesce((max(votes, 2) OVER unit)[2], 0))::INT
    ] AS outcome
FROM parties
WHERE before > 0 OR votes > 0
WINDOW unit AS (PARTITION BY contest, dept, site)
