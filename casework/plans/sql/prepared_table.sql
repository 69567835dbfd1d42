-- The prepared request table (CTE `prepared`) in DuckDB: typed amounts and birth date, age at 2025-01-01,
-- grouped gender and race, merged statuses and every classification label.
-- Reads the CTE `cleaned` (cleaned_requests.sql).
SELECT
    document_id, created_at, client_name, first_name, last_name, dob AS date_of_birth,
    CASE WHEN race IN ('Black', 'White', 'Hispanic/Latinx') THEN race ELSE 'Unknown/Other' END AS race,
    CASE WHEN gender IN ('Cis Man', 'Male') THEN 'Male'
         WHEN gender IN ('Cis Woman', 'Female') THEN 'Female'
         ELSE 'Unknown/Other' END AS gender,
    rs AS request_status, bs AS bail_status, amount AS total_bail_amount,
    arrest_date, oca_number, next_court_date, attorney_name, employment_status, homelessness, facility,
    case1_charge_type, case1_charges, case2_charge_type, case2_charges,
    case3_charge_type, case3_charges, case4_charge_type, case4_charges,
    case1_case_number, case1_bail_disposition,
    year(DATE '2025-01-01') - year(dob)
        - CASE WHEN 101 < month(dob) * 100 + day(dob) THEN 1 ELSE 0 END AS age,
    CASE WHEN request_status IN ('Completed', 'New', 'In Process') THEN 'Completed' ELSE request_status END AS bail_request_status,
    CASE WHEN bs IN ('Returned', 'Eligible for Return', 'Final Forfeit') THEN 'Closed'
         WHEN bs IN ('Posted', 'FTA') THEN 'Open' END AS case_status,
    CASE WHEN case1_bail_disposition IN ('Bond Surrendered', 'Bond Relieved', 'Bond Revoked', 'Capias Served', 'Final Forfeit')
              THEN 'Unsuccessful'
         WHEN case1_bail_disposition = 'Abated By Death' THEN 'Abated By Death'
         ELSE 'Successful' END AS outcome,
    CASE WHEN case1_bail_disposition = 'Guilty of Lesser' THEN 'Guilty'
         WHEN case1_bail_disposition IN ('Judgement Deferred', 'No True Bill', 'Not Guilty, Trial') THEN 'Dismissed'
         WHEN case1_bail_disposition IN ('Bond Surrendered', 'Bond Relieved', 'Bond Revoked') THEN 'Bond Surrendered'
         ELSE case1_bail_disposition END AS disposition,
    CASE WHEN coalesce(case1_charge_type IN ('Felony', 'Felony & Misdemeanor'), false)
           OR coalesce(case2_charge_type IN ('Felony', 'Felony & Misdemeanor'), false)
           OR coalesce(case3_charge_type IN ('Felony', 'Felony & Misdemeanor'), false)
           OR coalesce(case4_charge_type IN ('Felony', 'Felony & Misdemeanor'), false)
         THEN 'Felony' ELSE case1_charge_type END AS highest_offense,
    coalesce(contains(lower(case1_charges), 'dom') OR contains(lower(case1_charges), 'dv'), false)
      OR coalesce(contains(lower(case2_charges), 'dom') OR contains(lower(case2_charges), 'dv'), false)
      OR coalesce(contains(lower(case3_charges), 'dom') OR contains(lower(case3_charges), 'dv'), false)
      OR coalesce(contains(lower(case4_charges), 'dom') OR contains(lower(case4_charges), 'dv'), false) AS dv
FROM (
    SELECT *,
        CASE WHEN request_status IN ('New', 'In Process') THEN 'New or In Process' ELSE request_status END AS rs,
        CASE WHEN bail_status = 'Partial Return' THEN 'Returned' ELSE bail_status END AS bs,
        CASE WHEN regexp_full_match(trim(total_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?')
             THEN TRY_CAST(trim(total_bail_amount) AS DECIMAL(18, 2)) END AS amount,
        CASE WHEN regexp_full_match(date_of_birth, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(date_of_birth, '%m/%d/%Y') AS DATE) END AS dob
    FROM cleaned
) t
