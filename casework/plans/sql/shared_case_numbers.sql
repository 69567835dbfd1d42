SELECT case1_case_number, count(DISTINCT document_id) AS n_documents,
       count(DISTINCT lower(trim(first_name, ' ')) || chr(1) || lower(trim(last_name, ' ')) || chr(1)
         || CASE WHEN regexp_full_match(date_of_birth, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_of_birth, '%m/%d/%Y')::DATE END) AS n_people,
       count(DISTINCT document_id) FILTER (request_status IN ('Completed', 'New', 'In Process', 'New or In Process')) AS n_posted
FROM cleaned WHERE case1_case_number IS NOT NULL GROUP BY case1_case_number HAVING count(DISTINCT document_id) >= 2
