-- Every named state's totals with its map region.
-- needs: sum_state
SELECT sum_state.*, ifnull(renamed, state) AS region
FROM sum_state LEFT JOIN (VALUES
    ('Andaman and Nicobar Island', 'Andaman & Nicobar'), ('Chandigarh UT', 'Chandigarh'),
    ('Dadra and Nagar Haveli (UT)', 'Dadra and Nagar Haveli and Daman and Diu'),
    ('Daman and Diu', 'Dadra and Nagar Haveli and Daman and Diu'), ('Jammu and Kashmir', 'Jammu & Kashmir'),
    ('Ladakh UT', 'Ladakh'), ('Lakshadweep UT', 'Lakshadweep'), ('NCT of Delhi', 'Delhi'),
    ('Puducherry UT', 'Puducherry')
) AS renamings(state, renamed) USING (state)
WHERE state IS NOT NULL
