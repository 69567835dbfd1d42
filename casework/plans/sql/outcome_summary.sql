-- Closed cases by grouped disposition under each outcome filter.
WITH closed AS (
    SELECT * FROM prepared WHERE request_status = 'Completed' AND case_status = 'Closed'
), filtered AS (
    SELECT 'All' AS outcome_filter, * FROM closed
    UNION ALL SELECT 'Successful', * FROM closed WHERE outcome = 'Successful'
    UNION ALL SELECT 'Unsuccessful', * FROM closed WHERE outcome = 'Unsuccessful'
), g AS (
    SELECT outcome_filter, disposition, CAST(count(*) AS BIGINT) AS n,
           CAST(coalesce(sum(total_bail_amount), 0) AS DECIMAL(28, 2)) AS total_amount
    FROM filtered WHERE disposition IS NOT NULL GROUP BY outcome_filter, disposition
)
SELECT outcome_filter,
       CASE WHEN disposition IN ('Bond Surrendered', 'Bond Relieved', 'Bond Revoked', 'Capias Served', 'Final Forfeit')
                THEN 'Unsuccessful'
            WHEN disposition = 'Abated By Death' THEN 'Abated By Death' ELSE 'Successful' END AS outcome,
       disposition, n,
       round_even(CAST(n AS DOUBLE) * 100 / CAST(sum(n) OVER (PARTITION BY outcome_filter) AS DOUBLE) * 10, 0) / 10 AS pct,
       total_amount,
       CAST(row_number() OVER (PARTITION BY outcome_filter ORDER BY n DESC, disposition) AS INTEGER) AS position
FROM g
