-- Closed posted cases per attorney: counts by success outcome and the successful share.
SELECT attorney_name, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE outcome = 'Successful') AS BIGINT) AS n_successful,
       CAST(count(*) FILTER (WHERE outcome = 'Unsuccessful') AS BIGINT) AS n_unsuccessful,
       CAST(count(*) FILTER (WHERE outcome = 'Successful') AS DOUBLE) * 100 / count(*) AS success_pct
FROM prepared
WHERE request_status = 'Completed' AND case_status = 'Closed'
GROUP BY attorney_name
