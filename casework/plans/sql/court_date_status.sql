-- Open posted cases per facility by whether the next court date is upcoming, past or missing (as of 2025-01-01).
SELECT facility, CAST(count(*) AS BIGINT) AS n_open,
       CAST(count(*) FILTER (WHERE d >= DATE '2025-01-01') AS BIGINT) AS n_upcoming,
       CAST(count(*) FILTER (WHERE d < DATE '2025-01-01') AS BIGINT) AS n_past,
       CAST(count(*) FILTER (WHERE d IS NULL) AS BIGINT) AS n_no_date
FROM (
    SELECT facility,
           CASE WHEN regexp_full_match(next_court_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(next_court_date, '%m/%d/%Y') AS DATE) END AS d
    FROM cleaned
    WHERE request_status IN ('Completed', 'New', 'In Process') AND bail_status IN ('Posted', 'FTA')
) t GROUP BY facility
