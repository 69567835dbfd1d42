-- Share of closed cases whose charge text suggests domestic violence.
SELECT n, n_base, CASE WHEN n_base > 0 THEN CAST(printf('%.2f', CAST(n AS DOUBLE) * 100 / n_base) AS DOUBLE) END AS pct
FROM (
    SELECT CAST(count(*) FILTER (WHERE dv) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS n_base
    FROM prepared WHERE request_status = 'Completed' AND case_status = 'Closed'
) g
