-- Requests, distinct people and rows without a person key per bail request status.
SELECT bail_request_status, CAST(count(*) AS BIGINT) AS n_requests,
       CAST(count(DISTINCT CASE WHEN fk IS NOT NULL AND lk IS NOT NULL AND dob IS NOT NULL THEN (fk, lk, dob) END) AS BIGINT) AS n_people,
       CAST(count(*) FILTER (WHERE fk IS NULL OR lk IS NULL OR dob IS NULL) AS BIGINT) AS n_without_key
FROM (SELECT document_id, lower(trim(first_name)) AS fk, lower(trim(last_name)) AS lk, dob,
           request_status AS raw_status, bail_request_status, created_at
    FROM (SELECT *, date_of_birth AS dob FROM prepared) p) t WHERE bail_request_status IS NOT NULL GROUP BY bail_request_status
