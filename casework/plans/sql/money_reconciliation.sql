-- Rows whose total bail amount differs from the sum of their slot bail amounts.
SELECT document_id, total_amount, bail_amount_summed, CAST(total_amount - bail_amount_summed AS DECIMAL(22, 2)) AS difference
FROM (SELECT document_id, CASE WHEN regexp_full_match(trim(total_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(total_bail_amount) AS DECIMAL(18, 2)) END AS total_amount, CAST(coalesce(CASE WHEN regexp_full_match(trim(case1_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case1_bail_amount) AS DECIMAL(18, 2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(case2_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case2_bail_amount) AS DECIMAL(18, 2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(case3_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case3_bail_amount) AS DECIMAL(18, 2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(case4_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case4_bail_amount) AS DECIMAL(18, 2)) END, 0) AS DECIMAL(21, 2)) AS bail_amount_summed FROM cleaned) t
WHERE total_amount IS NOT NULL AND total_amount <> bail_amount_summed
