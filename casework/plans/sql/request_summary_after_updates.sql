-- Request summary after each request takes its latest re-exported status and amount.
WITH u AS (
    SELECT CASE WHEN document_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE document_id END AS document_id, exported_at, CASE WHEN request_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE request_status END AS request_status,
           CASE WHEN total_bail_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE total_bail_amount END AS total_bail_amount
    FROM request_updates
), latest AS (SELECT DISTINCT ON (document_id) * FROM u ORDER BY document_id, exported_at DESC),
cur AS (
    SELECT CASE WHEN l.exported_at IS NOT NULL THEN l.request_status ELSE c.request_status END AS rs0,
           CASE WHEN l.exported_at IS NOT NULL THEN l.total_bail_amount ELSE c.total_bail_amount END AS amt0
    FROM cleaned c LEFT JOIN latest l ON c.document_id = l.document_id
), p AS (
    SELECT CASE WHEN rs0 IN ('New', 'In Process') THEN 'New or In Process' ELSE rs0 END AS request_status,
           CASE WHEN regexp_full_match(trim(amt0), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(amt0) AS DECIMAL(18, 2)) END AS amount
    FROM cur
)
SELECT request_status, n,
       round_even(CAST(n AS DOUBLE) * 100 / CAST(sum(n) OVER () AS DOUBLE) * 10, 0) / 10 AS pct,
       total_amount, avg_amount,
       CAST(total_amount AS DOUBLE) * 100 / nullif(CAST(sum(total_amount) OVER () AS DOUBLE), 0) AS amount_pct,
       CAST(row_number() OVER (ORDER BY n DESC, request_status) AS INTEGER) AS position
FROM (
    SELECT request_status, CAST(count(*) AS BIGINT) AS n, CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_amount,
           CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_amount
    FROM p WHERE request_status IS NOT NULL GROUP BY request_status
) g
