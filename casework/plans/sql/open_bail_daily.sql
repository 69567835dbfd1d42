-- Each day's request table is built anew here, without using the day before.
WITH days AS (
  SELECT DISTINCT exported_at::DATE AS day FROM request_reexports UNION SELECT DISTINCT exported_at::DATE FROM request_updates
), full_rows AS (
  SELECT day, document_id, max(exported_at) AS stamp, arg_max((request_status, bail_status, total_bail_amount), exported_at) AS r
  FROM days JOIN request_reexports ON exported_at < day + INTERVAL 1 DAY GROUP BY day, document_id
), status_rows AS (
  SELECT day, document_id, max(exported_at) AS stamp, arg_max((request_status, bail_status, total_bail_amount), exported_at) AS r
  FROM days JOIN request_updates ON exported_at < day + INTERVAL 1 DAY GROUP BY day, document_id
), started AS (
  SELECT day, document_id, stamp, r FROM full_rows
  UNION ALL
  SELECT day, document_id, NULL, (request_status, bail_status, total_bail_amount)
  FROM days, bail_requests b WHERE NOT EXISTS (SELECT 1 FROM full_rows f WHERE f.day = days.day AND f.document_id = b.document_id)
), merged AS (
  SELECT s.day, CASE WHEN u.stamp IS NOT NULL AND (s.stamp IS NULL OR u.stamp > s.stamp) THEN u.r ELSE s.r END AS r
  FROM started s LEFT JOIN status_rows u ON u.day = s.day AND u.document_id = s.document_id
), open_rows AS (
  SELECT day, r[1] IN ('Completed', 'New', 'In Process', 'New or In Process') AND r[2] IN ('Posted', 'FTA') AS open, r[2] = 'FTA' AS fta,
         CASE WHEN regexp_full_match(trim(r[3], ' '), '-?[0-9]+(\.[0-9]{1,2})?') THEN trim(r[3], ' ')::DECIMAL(18,2) END AS amount
  FROM merged
)
SELECT day, count(*) FILTER (open) AS n_open, count(*) FILTER (open AND fta) AS n_fta,
       coalesce(sum(amount) FILTER (open), 0) AS open_amount, count(*) FILTER (open AND amount IS NULL) AS n_missing_amount
FROM open_rows GROUP BY day
