-- Posted cases whose court date passed a week before the data ends, without a newer export by then.
WITH u AS (
    SELECT DISTINCT document_id, exported_at,
           CASE WHEN bail_status = 'Posted' AND regexp_full_match(next_court_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN TRY_STRPTIME(next_court_date, '%m/%d/%Y')::DATE END AS court_date
    FROM request_updates
), due AS (
    SELECT *, GREATEST((court_date + 7)::TIMESTAMP, exported_at) AS due_at,
           LEAD(exported_at) OVER (PARTITION BY document_id ORDER BY exported_at) AS next_at,
           MAX(exported_at) OVER () AS latest
    FROM u
)
SELECT document_id, exported_at, court_date, due_at
FROM due
WHERE court_date IS NOT NULL AND due_at <= latest AND (next_at IS NULL OR next_at > due_at)
