-- Requests and money per creation month and bail request status.
SELECT month, bail_request_status, CAST(count(*) AS BIGINT) AS n,
       CAST(coalesce(sum(total_bail_amount), 0) AS DECIMAL(28, 2)) AS total_amount
FROM (
    SELECT CAST(date_trunc('month', try_strptime(created_at, '%m/%d/%Y %I:%M:%S %p')) AS DATE) AS month, *
    FROM prepared
) t WHERE month IS NOT NULL AND bail_request_status IS NOT NULL GROUP BY month, bail_request_status
