-- Old or misspelt state names and today's names.
SELECT * FROM (VALUES
    ('telegana', 'Telangana'), ('telengana', 'Telangana'), ('orissa', 'Odisha'), ('pondicherry', 'Puducherry'),
    ('uttaranchal', 'Uttarakhand'), ('chattisgarh', 'Chhattisgarh')
) AS spellings(old_name, new_name)
