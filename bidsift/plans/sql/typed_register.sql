-- The typed register without personal data.
SELECT nullif(corporate_identification_number, '') AS cin, nullif(company_name, '') AS company_name,
       nullif(company_status, '') AS status,
       if(date_of_registration SIMILAR TO '\d\d-\d\d-\d{4}', try_strptime(date_of_registration, '%d-%m-%Y')::DATE, NULL)
           AS reg_date,
       nullif(registered_state, '') AS reg_state,
       if(paidup_capital SIMILAR TO '\d+(\.\d+)?', try(paidup_capital::DOUBLE), NULL) AS paidup_capital
FROM company_register
