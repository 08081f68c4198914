-- uses: labelled_entries, surrounding_winners
SELECT
    e.* EXCLUDE (contest, winner, x, y),
    upper(trim(regexp_replace(strip_accents(coalesce(winner, area_winner)), '\s+', ' ', 'g'))) AS winner,
    area_winner, x, y
FROM labelled_entries e JOIN surrounding_winners USING (bundle_id, site, contest)
WHERE contest = 'gobernador' AND area_level = 'province'
