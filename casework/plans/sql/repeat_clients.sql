-- People with two or more request rows.
SELECT fk AS first_key, lk AS last_key, dob AS date_of_birth, CAST(count(*) AS BIGINT) AS n_requests,
       CAST(count(DISTINCT document_id) AS BIGINT) AS n_documents,
       CAST(count(*) FILTER (WHERE request_status IN ('Completed', 'New', 'In Process')) AS BIGINT) AS n_posted
FROM (
    SELECT document_id, lower(trim(first_name)) AS fk, lower(trim(last_name)) AS lk,
           CASE WHEN regexp_full_match(date_of_birth, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_of_birth, '%m/%d/%Y') AS DATE) END AS dob, request_status
    FROM cleaned
) t WHERE fk IS NOT NULL AND lk IS NOT NULL AND dob IS NOT NULL
GROUP BY fk, lk, dob HAVING count(*) >= 2
