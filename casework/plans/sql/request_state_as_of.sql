-- Base rows as they stood at 2025-03-01 00:00:00.
WITH u AS (
    SELECT CASE WHEN document_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE document_id END AS document_id, exported_at,
           CASE WHEN request_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE request_status END AS request_status,
           CASE WHEN bail_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE bail_status END AS bail_status,
           CASE WHEN total_bail_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE total_bail_amount END AS total_bail_amount,
           CASE WHEN case1_bail_disposition IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE case1_bail_disposition END AS case1_bail_disposition,
           CASE WHEN case1_bail_disposition_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE case1_bail_disposition_date END AS case1_bail_disposition_date,
           CASE WHEN next_court_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE next_court_date END AS next_court_date
    FROM request_updates
), latest AS (
    SELECT DISTINCT ON (document_id) * FROM u WHERE exported_at <= TIMESTAMP '2025-03-01 00:00:00' ORDER BY document_id, exported_at DESC
)
SELECT c.document_id,
       CASE WHEN l.exported_at IS NOT NULL THEN l.request_status ELSE c.request_status END AS request_status, CASE WHEN l.exported_at IS NOT NULL THEN l.bail_status ELSE c.bail_status END AS bail_status, CASE WHEN l.exported_at IS NOT NULL THEN l.total_bail_amount ELSE c.total_bail_amount END AS total_bail_amount, CASE WHEN l.exported_at IS NOT NULL THEN l.case1_bail_disposition ELSE c.case1_bail_disposition END AS case1_bail_disposition, CASE WHEN l.exported_at IS NOT NULL THEN l.case1_bail_disposition_date ELSE c.case1_bail_disposition_date END AS case1_bail_disposition_date, CASE WHEN l.exported_at IS NOT NULL THEN l.next_court_date ELSE c.next_court_date END AS next_court_date,
       l.exported_at AS state_exported_at
FROM cleaned c LEFT JOIN latest l ON c.document_id = l.document_id
