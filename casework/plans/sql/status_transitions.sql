-- Bail-status changes between consecutive re-exports of a request.
WITH u AS (
    SELECT DISTINCT document_id, exported_at, bail_status FROM (
    SELECT CASE WHEN document_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE document_id END AS document_id, exported_at,
           CASE WHEN request_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE request_status END AS request_status,
           CASE WHEN bail_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE bail_status END AS bail_status,
           CASE WHEN total_bail_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE total_bail_amount END AS total_bail_amount,
           CASE WHEN case1_bail_disposition IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE case1_bail_disposition END AS case1_bail_disposition,
           CASE WHEN case1_bail_disposition_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE case1_bail_disposition_date END AS case1_bail_disposition_date,
           CASE WHEN next_court_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE next_court_date END AS next_court_date
    FROM request_updates
    ) x
), p AS (
    SELECT lag(bail_status) OVER (PARTITION BY document_id ORDER BY exported_at) AS from_status,
           bail_status AS to_status,
           row_number() OVER (PARTITION BY document_id ORDER BY exported_at) AS rn
    FROM u
)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS n FROM p
WHERE rn > 1 AND from_status IS DISTINCT FROM to_status GROUP BY from_status, to_status
