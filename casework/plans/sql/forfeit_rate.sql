-- Final forfeits among closed cases.
SELECT n, n_base,
       CASE WHEN n_base > 0 THEN CAST(printf('%.2f', CAST(n AS DOUBLE) * 100 / n_base) AS DOUBLE) END AS pct,
       CASE WHEN n_missing_amount = 0 THEN known_amount END AS total_amount,
       known_amount, n_missing_amount
FROM (
    SELECT CAST(count(*) FILTER (WHERE bail_status = 'Final Forfeit') AS BIGINT) AS n,
           CAST(count(*) AS BIGINT) AS n_base,
           CAST(coalesce(sum(total_bail_amount) FILTER (WHERE bail_status = 'Final Forfeit'), 0) AS DECIMAL(28, 2)) AS known_amount,
           CAST(count(*) FILTER (WHERE bail_status = 'Final Forfeit' AND total_bail_amount IS NULL) AS BIGINT) AS n_missing_amount
    FROM prepared WHERE request_status = 'Completed' AND case_status = 'Closed'
) g
