-- Days from slot 1's date posted to its date returned, per grouped disposition, for posted requests.
WITH s AS (
    SELECT disposition,
           CASE WHEN regexp_full_match(case1_date_posted, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 AND regexp_full_match(case1_date_returned, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN datediff('day', CAST(try_strptime(case1_date_posted, '%m/%d/%Y') AS DATE),
                              CAST(try_strptime(case1_date_returned, '%m/%d/%Y') AS DATE)) END AS days
    FROM (
        SELECT *,
               CASE WHEN case1_bail_disposition = 'Guilty of Lesser' THEN 'Guilty'
                    WHEN case1_bail_disposition IN ('Judgement Deferred', 'No True Bill', 'Not Guilty, Trial') THEN 'Dismissed'
                    WHEN case1_bail_disposition IN ('Bond Surrendered', 'Bond Relieved', 'Bond Revoked') THEN 'Bond Surrendered'
                    ELSE case1_bail_disposition END AS disposition
        FROM cleaned
        WHERE request_status IN ('Completed', 'New', 'In Process')
    ) t
)
SELECT disposition, CAST(count(*) AS BIGINT) AS n, CAST(count(days) AS BIGINT) AS n_returned,
       CAST(min(days) AS INTEGER) AS min_days,
       CAST(quantile_disc(days, 0.5) AS INTEGER) AS median_days,
       round_even(avg(days) * 100, 0) / 100 AS mean_days, CAST(max(days) AS INTEGER) AS max_days
FROM s GROUP BY disposition
