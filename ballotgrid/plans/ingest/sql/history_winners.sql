-- uses: history_cells
WITH parties AS (
    SELECT
        subprocess_id, ltrim(cells[list_position(header, 'Codigo MUNICIPIO')], '0') AS municipality, election_year,
        opcion, coalesce(sum(conteo) FILTER (is_party), 0) AS votes, min(column_no) AS column_no
    FROM history_cells
    GROUP BY ALL
), winners AS (
    SELECT
        subprocess_id, municipality, election_year, sum(votes)::BIGINT AS valid_votes,
        arg_min(opcion, (-votes, column_no, opcion)) FILTER (votes > 0) AS winner, max(votes) FILTER (votes > 0) AS most
    FROM parties
    WHERE municipality <> ''
    GROUP BY ALL
)
SELECT * EXCLUDE (most), if(valid_votes = 0, 0 * most, round(1e4 * most / valid_votes) / 1e4) AS winner_share
FROM winners
