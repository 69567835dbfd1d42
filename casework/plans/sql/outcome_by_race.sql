-- Success outcome of closed cases per grouped race.
SELECT race, outcome, n, CAST(n AS DOUBLE) * 100 / sum(n) OVER (PARTITION BY race) AS pct
FROM (
    SELECT race, outcome, CAST(count(*) AS BIGINT) AS n FROM prepared
    WHERE request_status = 'Completed' AND case_status = 'Closed' GROUP BY race, outcome
) g
