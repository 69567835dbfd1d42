-- Success outcome of closed cases per highest charge type.
SELECT charge_type, outcome, n, CAST(n AS DOUBLE) * 100 / sum(n) OVER (PARTITION BY charge_type) AS pct
FROM (
    SELECT highest_offense AS charge_type, outcome, CAST(count(*) AS BIGINT) AS n FROM prepared
    WHERE request_status = 'Completed' AND case_status = 'Closed' AND highest_offense IS NOT NULL
    GROUP BY highest_offense, outcome
) g
