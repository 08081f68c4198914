-- uses: surrounding_winners
SELECT surrounding_winners.* FROM surrounding_winners JOIN contests USING (contest) WHERE scope_level = 'department'
