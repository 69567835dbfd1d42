-- Posted requests whose case is still open, with the next court date.
SELECT document_id, first_name, last_name, bail_status, CASE WHEN regexp_full_match(trim(total_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(total_bail_amount) AS DECIMAL(18, 2)) END AS total_bail_amount,
       facility, attorney_name,
       CASE WHEN regexp_full_match(next_court_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(next_court_date, '%m/%d/%Y') AS DATE) END AS next_court_date,
       case1_case_number
FROM cleaned WHERE request_status IN ('Completed', 'New', 'In Process') AND bail_status IN ('Posted', 'FTA')
