-- Final forfeits per month of the bail disposition date, with money and missing amounts.
SELECT month, CAST(count(*) AS BIGINT) AS n,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_amount,
       CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS n_missing_amount
FROM (
    SELECT CASE WHEN regexp_full_match(case1_bail_disposition_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(date_trunc('month', try_strptime(case1_bail_disposition_date, '%m/%d/%Y')) AS DATE) END AS month,
           CASE WHEN regexp_full_match(trim(total_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?')
                THEN TRY_CAST(trim(total_bail_amount) AS DECIMAL(18, 2)) END AS amount
    FROM cleaned WHERE request_status = 'Completed' AND bail_status = 'Final Forfeit'
) t GROUP BY month
