WITH sheets AS (
    SELECT
        *, count(*) OVER (PARTITION BY round_no, contest, dept, station) AS sheets,
        [registered, reported_valid, blank_votes, null_votes, cast_votes, real_valid, real_cast] AS counts
    FROM turnout
), votes AS (
    SELECT
        round_no, contest, dept, station,
        count(*) > count(DISTINCT party) AS repeats, min(votes) AS least_votes, coalesce(sum(votes), 0) AS party_sum
    FROM tallies
    GROUP BY ALL
), tested AS (
    SELECT round_no, contest, dept, station, unnest([
        if(sheets IS NULL, 'no_turnout', NULL),
        if(party_sum IS NULL, 'no_tallies', NULL),
        if(sheets > 1, 'repeated_turnout', NULL),
        if(repeats, 'repeated_party', NULL),
        if(list_count(counts) < 7, 'missing_count', NULL),
        if(list_min(counts) < 0 OR least_votes < 0, 'negative_count', NULL),
        if(party_sum <> reported_valid, 'party_sum', NULL),
        if(reported_valid + blank_votes + null_votes <> cast_votes, 'cast_sum', NULL),
        if(cast_votes > registered, 'over_registered', NULL),
        if(real_valid <> reported_valid OR real_cast <> cast_votes, 'real_differs', NULL)
    ]) AS rule
    FROM sheets FULL JOIN votes USING (round_no, contest, dept, station)
)
SELECT DISTINCT * FROM tested WHERE rule IS NOT NULL
