-- Posted requests per merged bail status: money posted, returned and outstanding.
SELECT bail_status, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(posted) AS DECIMAL(28, 2)) AS bail_posted, CAST(sum(returned) AS DECIMAL(28, 2)) AS amount_returned,
       CAST(sum(posted) - sum(returned) AS DECIMAL(29, 2)) AS outstanding
FROM (
    SELECT CASE WHEN bail_status = 'Partial Return' THEN 'Returned' ELSE bail_status END AS bail_status,
           CAST(coalesce(CASE WHEN regexp_full_match(trim(case1_bail_amount_posted), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case1_bail_amount_posted) AS DECIMAL(18, 2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(case2_bail_amount_posted), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case2_bail_amount_posted) AS DECIMAL(18, 2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(case3_bail_amount_posted), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case3_bail_amount_posted) AS DECIMAL(18, 2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(case4_bail_amount_posted), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case4_bail_amount_posted) AS DECIMAL(18, 2)) END, 0) AS DECIMAL(21, 2)) AS posted, CAST(coalesce(CASE WHEN regexp_full_match(trim(case1_amount_returned), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case1_amount_returned) AS DECIMAL(18, 2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(case2_amount_returned), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case2_amount_returned) AS DECIMAL(18, 2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(case3_amount_returned), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case3_amount_returned) AS DECIMAL(18, 2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(case4_amount_returned), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case4_amount_returned) AS DECIMAL(18, 2)) END, 0) AS DECIMAL(21, 2)) AS returned
    FROM cleaned WHERE request_status IN ('Completed', 'New', 'In Process')
) t WHERE bail_status IS NOT NULL GROUP BY bail_status
