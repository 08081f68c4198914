SELECT
    *,
    count(*) OVER alike::INT AS spellings,
    sum(votes) OVER alike::BIGINT AS merged_votes,
    first(party) OVER (alike ORDER BY votes DESC, party) AS main_spelling
FROM (
    SELECT
        party,
        upper(trim(regexp_replace(strip_accents(party), '\s+', ' ', 'g'))) AS normalised_party,
        trim(regexp_replace(lower(strip_accents(party)), '[^a-z0-9]+', '-', 'g'), '-') AS party_slug,
        coalesce(sum(votes), 0)::BIGINT AS votes,
        count(DISTINCT dept)::INT AS departments
    FROM tallies
    GROUP BY party
)
WINDOW alike AS (PARTITION BY normalised_party)
