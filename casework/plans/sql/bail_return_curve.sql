-- Share of posted cases returned, forfeited or still out by days since posting, as of 2025-01-01.
WITH dated AS (
    SELECT bail_status,
           CASE WHEN regexp_full_match(case1_date_posted, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_STRPTIME(case1_date_posted, '%m/%d/%Y')::DATE END AS posted,
           CASE WHEN regexp_full_match(case1_date_returned, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_STRPTIME(case1_date_returned, '%m/%d/%Y')::DATE END AS returned,
           CASE WHEN bail_status = 'Final Forfeit' AND regexp_full_match(case1_bail_disposition_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN TRY_STRPTIME(case1_bail_disposition_date, '%m/%d/%Y')::DATE END AS forfeited
    FROM cleaned
    WHERE request_status IN ('Completed', 'New', 'In Process', 'New or In Process')
), cases AS (
    SELECT posted, CASE WHEN returned <= DATE '2025-01-01' THEN returned END AS r, CASE WHEN forfeited <= DATE '2025-01-01' THEN forfeited END AS f
    FROM dated
    WHERE posted <= DATE '2025-01-01'
      AND NOT (COALESCE(bail_status, '') IN ('Returned', 'Partial Return', 'Final Forfeit') AND returned IS NULL AND forfeited IS NULL)
), lengths AS (
    SELECT date_diff('day', posted, COALESCE(LEAST(r, f), DATE '2025-01-01')) AS day,
           CASE WHEN r IS NULL AND f IS NULL THEN 'open' WHEN f IS NULL OR r <= f THEN 'returned' ELSE 'forfeited' END AS how
    FROM cases
), ends AS (
    SELECT day::INTEGER AS day, (SELECT COUNT(*) FROM lengths b WHERE b.day >= a.day) AS n_at_risk,
           COUNT(*) FILTER (how = 'returned') AS n_returned, COUNT(*) FILTER (how = 'forfeited') AS n_forfeited
    FROM lengths a WHERE day >= 0 GROUP BY day HAVING COUNT(*) FILTER (how <> 'open') > 0
), curve AS (
    SELECT *, PRODUCT(1 - (n_returned + n_forfeited) / n_at_risk::DOUBLE) OVER (ORDER BY day) AS still_out FROM ends
), steps AS (
    SELECT *, COALESCE(LAG(still_out) OVER (ORDER BY day), 1) AS before FROM curve
)
SELECT day, n_at_risk, n_returned, n_forfeited, still_out,
       SUM(before * n_returned / n_at_risk) OVER (ORDER BY day) AS returned_share,
       SUM(before * n_forfeited / n_at_risk) OVER (ORDER BY day) AS forfeited_share
FROM steps
