-- Failure-to-appear rate among posted requests per raw facility.
SELECT facility, CAST(count(*) AS BIGINT) AS n_base, CAST(count(*) FILTER (WHERE bail_status = 'FTA') AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE bail_status = 'FTA') AS DOUBLE) * 100 / count(*) AS pct
FROM prepared WHERE bail_request_status = 'Completed' AND facility IS NOT NULL GROUP BY facility
