-- Per row: merged request and bail statuses, bail request status (from the merged status) and case status.
SELECT document_id, request_status, bail_status,
       CASE WHEN request_status = 'New or In Process' THEN 'Completed' ELSE request_status END AS bail_request_status,
       case_status
FROM prepared
