-- The three rate sentences as text parts.
WITH r AS (
    SELECT 'dv' AS statement,
           count(*) FILTER (WHERE request_status = 'Completed' AND case_status = 'Closed' AND dv) AS n,
           count(*) FILTER (WHERE request_status = 'Completed' AND case_status = 'Closed') AS n_base,
           NULL::DECIMAL(28, 2) AS total, 0 AS missing
    FROM prepared
    UNION ALL
    SELECT 'fta',
           count(*) FILTER (WHERE bail_request_status = 'Completed' AND bail_status = 'FTA'),
           count(*) FILTER (WHERE bail_request_status = 'Completed'),
           coalesce(sum(total_bail_amount) FILTER (WHERE bail_request_status = 'Completed' AND bail_status = 'FTA'), 0),
           count(*) FILTER (WHERE bail_request_status = 'Completed' AND bail_status = 'FTA' AND total_bail_amount IS NULL)
    FROM prepared
    UNION ALL
    SELECT 'forfeit',
           count(*) FILTER (WHERE request_status = 'Completed' AND bail_status = 'Final Forfeit'),
           count(*) FILTER (WHERE request_status = 'Completed' AND case_status = 'Closed'),
           coalesce(sum(total_bail_amount) FILTER (WHERE request_status = 'Completed' AND bail_status = 'Final Forfeit'), 0),
           count(*) FILTER (WHERE request_status = 'Completed' AND bail_status = 'Final Forfeit' AND total_bail_amount IS NULL)
    FROM prepared
)
SELECT statement, CAST(n AS BIGINT) AS n, CAST(n_base AS BIGINT) AS n_base,
       CASE WHEN n_base > 0 THEN CAST(CAST(printf('%.2f', CAST(n AS DOUBLE) * 100 / n_base) AS DOUBLE) AS VARCHAR) || '%' END AS rate_text,
       CASE WHEN statement <> 'dv' AND missing = 0 THEN '$' || format('{:,.0f}', CAST(total AS DOUBLE)) END AS amount_text
FROM r
