-- Closed domestic-violence cases by grouped disposition.
SELECT disposition, n,
       round_even(CAST(n AS DOUBLE) * 100 / CAST(sum(n) OVER () AS DOUBLE) * 10, 0) / 10 AS pct,
       total_amount,
       CAST(row_number() OVER (ORDER BY n DESC, disposition) AS INTEGER) AS position
FROM (
    SELECT disposition, CAST(count(*) AS BIGINT) AS n,
           CAST(coalesce(sum(total_bail_amount), 0) AS DECIMAL(28, 2)) AS total_amount
    FROM prepared
    WHERE request_status = 'Completed' AND case_status = 'Closed' AND dv AND disposition IS NOT NULL
    GROUP BY disposition
) g
