-- The request summary as display text.
SELECT request_status, CAST(n AS VARCHAR) AS count,
       printf('%.1f', pct) || '%' AS percentage,
       '$' || format('{:,.0f}', CAST(total_amount AS DOUBLE)) AS total_amount,
       '$' || format('{:,.0f}', avg_amount) AS average_amount,
       position
FROM (
    SELECT request_status, n,
           round_even(CAST(n AS DOUBLE) * 100 / CAST(sum(n) OVER () AS DOUBLE) * 10, 0) / 10 AS pct,
           total_amount, avg_amount,
           CAST(row_number() OVER (ORDER BY n DESC, request_status) AS INTEGER) AS position
    FROM (
        SELECT request_status, CAST(count(*) AS BIGINT) AS n,
               CAST(coalesce(sum(total_bail_amount), 0) AS DECIMAL(28, 2)) AS total_amount,
               CAST(sum(total_bail_amount) AS DOUBLE) / nullif(count(total_bail_amount), 0) AS avg_amount
        FROM prepared WHERE request_status IS NOT NULL GROUP BY request_status
    ) g
) s
