-- Posted requests whose person failed to appear.
SELECT document_id, first_name, last_name, CAST(age AS INTEGER) AS age, gender, race, request_status, bail_status,
       total_bail_amount, arrest_date, case1_case_number, case1_charges, case1_charge_type
FROM prepared WHERE bail_request_status = 'Completed' AND bail_status = 'FTA'
