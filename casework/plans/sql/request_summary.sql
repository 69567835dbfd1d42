-- Requests by merged request status: count, share, total and mean amount, share of money, position.
SELECT request_status, n,
       round_even(CAST(n AS DOUBLE) * 100 / CAST(sum(n) OVER () AS DOUBLE) * 10, 0) / 10 AS pct,
       total_amount, avg_amount,
       CAST(total_amount AS DOUBLE) * 100 / nullif(CAST(sum(total_amount) OVER () AS DOUBLE), 0) AS amount_pct,
       CAST(row_number() OVER (ORDER BY n DESC, request_status) AS INTEGER) AS position
FROM (
    SELECT request_status, CAST(count(*) AS BIGINT) AS n,
           CAST(coalesce(sum(total_bail_amount), 0) AS DECIMAL(28, 2)) AS total_amount,
           CAST(sum(total_bail_amount) AS DOUBLE) / nullif(count(total_bail_amount), 0) AS avg_amount
    FROM prepared WHERE request_status IS NOT NULL GROUP BY request_status
) g
