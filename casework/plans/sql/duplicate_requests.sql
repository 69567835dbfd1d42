-- Record ids on two or more rows, with the number of distinct row versions.
SELECT document_id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions
FROM (SELECT document_id, created_at, client_name, first_name, last_name, date_of_birth, race, gender, request_status, bail_status, total_bail_amount, arrest_date, oca_number, next_court_date, attorney_name, employment_status, homelessness, facility, case1_bail_amount, case1_initial_bail_amount, case1_bail_amount_posted, case1_amount_returned, case1_charge_type, case1_charges, case2_bail_amount, case2_initial_bail_amount, case2_bail_amount_posted, case2_amount_returned, case2_charge_type, case2_charges, case3_bail_amount, case3_initial_bail_amount, case3_bail_amount_posted, case3_amount_returned, case3_charge_type, case3_charges, case4_bail_amount, case4_initial_bail_amount, case4_bail_amount_posted, case4_amount_returned, case4_charge_type, case4_charges, case1_case_number, case1_date_posted, case1_bail_disposition, case1_bail_disposition_date, case1_case_disposition, case1_case_disposition_date, case1_bail_refunded, case1_date_returned, case1_disposition, case1_bail_posted_by, case5_charges, intake_notes, count(*) AS n FROM bail_requests GROUP BY ALL) v
GROUP BY document_id HAVING sum(n) >= 2
