-- Each request id's latest re-exported state and its number of distinct exports.
WITH u AS (
    SELECT CASE WHEN document_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE document_id END AS document_id, exported_at,
           CASE WHEN request_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE request_status END AS request_status,
           CASE WHEN bail_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE bail_status END AS bail_status,
           CASE WHEN total_bail_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE total_bail_amount END AS total_bail_amount,
           CASE WHEN case1_bail_disposition IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE case1_bail_disposition END AS case1_bail_disposition,
           CASE WHEN case1_bail_disposition_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE case1_bail_disposition_date END AS case1_bail_disposition_date,
           CASE WHEN next_court_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE next_court_date END AS next_court_date
    FROM request_updates
), n AS (SELECT document_id, CAST(count(DISTINCT exported_at) AS BIGINT) AS n_exports FROM u GROUP BY document_id)
SELECT l.document_id, l.exported_at, l.request_status, l.bail_status, l.total_bail_amount, l.case1_bail_disposition, l.case1_bail_disposition_date, l.next_court_date, n.n_exports
FROM (SELECT DISTINCT ON (document_id) * FROM u ORDER BY document_id, exported_at DESC) l JOIN n USING (document_id)
