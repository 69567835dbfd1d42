-- Row counts of the named cohorts.
WITH c AS (
    SELECT
        count(*) FILTER (WHERE bail_request_status = 'Completed') AS posted,
        count(*) FILTER (WHERE bail_request_status = 'Bail Not Made') AS not_posted,
        count(*) FILTER (WHERE bail_request_status = 'Completed' AND case_status = 'Open') AS posted_open,
        count(*) FILTER (WHERE bail_request_status = 'Completed' AND case_status = 'Closed') AS posted_closed,
        count(*) FILTER (WHERE request_status = 'Completed' AND case_status = 'Closed') AS closed,
        count(*) FILTER (WHERE bail_request_status = 'Completed' AND bail_status = 'FTA') AS fta,
        count(*) FILTER (WHERE request_status = 'Completed' AND bail_status = 'Final Forfeit') AS forfeit,
        count(*) FILTER (WHERE age > 15) AS over_15
    FROM prepared
)
SELECT cohort, CAST(n AS BIGINT) AS n FROM c
UNPIVOT (n FOR cohort IN (posted, not_posted, posted_open, posted_closed, closed, fta, forfeit, over_15))
