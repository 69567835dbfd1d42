-- The 52 required columns typed: decimal amounts, parsed birth date, other text unchanged.
SELECT
    document_id,
    created_at,
    client_name,
    first_name,
    last_name,
    CASE WHEN regexp_full_match(date_of_birth, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(date_of_birth, '%m/%d/%Y') AS DATE) END AS date_of_birth,
    race,
    gender,
    request_status,
    bail_status,
    CASE WHEN regexp_full_match(trim(total_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(total_bail_amount) AS DECIMAL(18, 2)) END AS total_bail_amount,
    arrest_date,
    oca_number,
    next_court_date,
    attorney_name,
    employment_status,
    homelessness,
    facility,
    CASE WHEN regexp_full_match(trim(case1_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case1_bail_amount) AS DECIMAL(18, 2)) END AS case1_bail_amount,
    CASE WHEN regexp_full_match(trim(case1_initial_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case1_initial_bail_amount) AS DECIMAL(18, 2)) END AS case1_initial_bail_amount,
    CASE WHEN regexp_full_match(trim(case1_bail_amount_posted), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case1_bail_amount_posted) AS DECIMAL(18, 2)) END AS case1_bail_amount_posted,
    CASE WHEN regexp_full_match(trim(case1_amount_returned), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case1_amount_returned) AS DECIMAL(18, 2)) END AS case1_amount_returned,
    case1_charge_type,
    case1_charges,
    CASE WHEN regexp_full_match(trim(case2_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case2_bail_amount) AS DECIMAL(18, 2)) END AS case2_bail_amount,
    CASE WHEN regexp_full_match(trim(case2_initial_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case2_initial_bail_amount) AS DECIMAL(18, 2)) END AS case2_initial_bail_amount,
    CASE WHEN regexp_full_match(trim(case2_bail_amount_posted), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case2_bail_amount_posted) AS DECIMAL(18, 2)) END AS case2_bail_amount_posted,
    CASE WHEN regexp_full_match(trim(case2_amount_returned), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case2_amount_returned) AS DECIMAL(18, 2)) END AS case2_amount_returned,
    case2_charge_type,
    case2_charges,
    CASE WHEN regexp_full_match(trim(case3_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case3_bail_amount) AS DECIMAL(18, 2)) END AS case3_bail_amount,
    CASE WHEN regexp_full_match(trim(case3_initial_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case3_initial_bail_amount) AS DECIMAL(18, 2)) END AS case3_initial_bail_amount,
    CASE WHEN regexp_full_match(trim(case3_bail_amount_posted), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case3_bail_amount_posted) AS DECIMAL(18, 2)) END AS case3_bail_amount_posted,
    CASE WHEN regexp_full_match(trim(case3_amount_returned), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case3_amount_returned) AS DECIMAL(18, 2)) END AS case3_amount_returned,
    case3_charge_type,
    case3_charges,
    CASE WHEN regexp_full_match(trim(case4_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case4_bail_amount) AS DECIMAL(18, 2)) END AS case4_bail_amount,
    CASE WHEN regexp_full_match(trim(case4_initial_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case4_initial_bail_amount) AS DECIMAL(18, 2)) END AS case4_initial_bail_amount,
    CASE WHEN regexp_full_match(trim(case4_bail_amount_posted), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case4_bail_amount_posted) AS DECIMAL(18, 2)) END AS case4_bail_amount_posted,
    CASE WHEN regexp_full_match(trim(case4_amount_returned), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case4_amount_returned) AS DECIMAL(18, 2)) END AS case4_amount_returned,
    case4_charge_type,
    case4_charges,
    case1_case_number,
    case1_date_posted,
    case1_bail_disposition,
    case1_bail_disposition_date,
    case1_case_disposition,
    case1_case_disposition_date,
    case1_bail_refunded,
    case1_date_returned,
    case1_disposition,
    case1_bail_posted_by
FROM cleaned
