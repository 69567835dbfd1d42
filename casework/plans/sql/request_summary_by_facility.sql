-- Requests and money per raw facility and merged request status.
SELECT facility, request_status, CAST(count(*) AS BIGINT) AS n,
       CAST(coalesce(sum(total_bail_amount), 0) AS DECIMAL(28, 2)) AS total_amount
FROM prepared WHERE facility IS NOT NULL AND request_status IS NOT NULL GROUP BY facility, request_status
