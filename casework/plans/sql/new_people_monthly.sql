-- Per creation month: requests, distinct people, first-time people.
WITH k AS (
    SELECT fk, lk, dob, CAST(date_trunc('month', try_strptime(created_at, '%m/%d/%Y %I:%M:%S %p')) AS DATE) AS month
    FROM (SELECT document_id, lower(trim(first_name)) AS fk, lower(trim(last_name)) AS lk, dob,
           request_status AS raw_status, bail_request_status, created_at
    FROM (SELECT *, date_of_birth AS dob FROM prepared) p) t
), kept AS (SELECT * FROM k WHERE fk IS NOT NULL AND lk IS NOT NULL AND dob IS NOT NULL AND month IS NOT NULL),
firsts AS (SELECT fk, lk, dob, min(month) AS first_month FROM kept GROUP BY fk, lk, dob)
SELECT month, CAST(count(*) AS BIGINT) AS n_requests, CAST(count(DISTINCT (fk, lk, dob)) AS BIGINT) AS n_people,
       CAST(count(DISTINCT CASE WHEN month = first_month THEN (fk, lk, dob) END) AS BIGINT) AS n_new_people
FROM kept JOIN firsts USING (fk, lk, dob) GROUP BY month
