-- Posted requests by bail status under each case-status filter.
WITH posted AS (
    SELECT * FROM prepared WHERE bail_request_status = 'Completed' AND bail_status IS NOT NULL
), filtered AS (
    SELECT 'All' AS status_filter, * FROM posted
    UNION ALL SELECT 'Open', * FROM posted WHERE case_status = 'Open'
    UNION ALL SELECT 'Closed', * FROM posted WHERE case_status = 'Closed'
), g AS (
    SELECT status_filter, case_status, bail_status, CAST(count(*) AS BIGINT) AS n,
           CAST(coalesce(sum(total_bail_amount), 0) AS DECIMAL(28, 2)) AS total_amount
    FROM filtered GROUP BY status_filter, case_status, bail_status
)
SELECT status_filter, case_status, bail_status, n,
       round_even(CAST(n AS DOUBLE) * 100 / CAST(sum(n) OVER (PARTITION BY status_filter) AS DOUBLE) * 10, 0) / 10 AS pct,
       total_amount,
       CAST(total_amount AS DOUBLE) * 100
           / nullif(CAST(sum(total_amount) OVER (PARTITION BY status_filter) AS DOUBLE), 0) AS amount_pct,
       CAST(row_number() OVER (PARTITION BY status_filter ORDER BY n DESC, bail_status) AS INTEGER) AS position
FROM g
