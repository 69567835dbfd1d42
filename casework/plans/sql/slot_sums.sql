-- Per row: the four slot amounts summed, null counted as 0.
SELECT document_id,
       CAST(coalesce(CASE WHEN regexp_full_match(trim(case1_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case1_bail_amount) AS DECIMAL(18, 2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(case2_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case2_bail_amount) AS DECIMAL(18, 2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(case3_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case3_bail_amount) AS DECIMAL(18, 2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(case4_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case4_bail_amount) AS DECIMAL(18, 2)) END, 0) AS DECIMAL(21, 2)) AS bail_amount_summed,
       CAST(coalesce(CASE WHEN regexp_full_match(trim(case1_initial_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case1_initial_bail_amount) AS DECIMAL(18, 2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(case2_initial_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case2_initial_bail_amount) AS DECIMAL(18, 2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(case3_initial_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case3_initial_bail_amount) AS DECIMAL(18, 2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(case4_initial_bail_amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case4_initial_bail_amount) AS DECIMAL(18, 2)) END, 0) AS DECIMAL(21, 2)) AS initial_bail_amount_summed,
       CAST(coalesce(CASE WHEN regexp_full_match(trim(case1_bail_amount_posted), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case1_bail_amount_posted) AS DECIMAL(18, 2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(case2_bail_amount_posted), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case2_bail_amount_posted) AS DECIMAL(18, 2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(case3_bail_amount_posted), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case3_bail_amount_posted) AS DECIMAL(18, 2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(case4_bail_amount_posted), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case4_bail_amount_posted) AS DECIMAL(18, 2)) END, 0) AS DECIMAL(21, 2)) AS bail_amount_posted_summed,
       CAST(coalesce(CASE WHEN regexp_full_match(trim(case1_amount_returned), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case1_amount_returned) AS DECIMAL(18, 2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(case2_amount_returned), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case2_amount_returned) AS DECIMAL(18, 2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(case3_amount_returned), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case3_amount_returned) AS DECIMAL(18, 2)) END, 0) + coalesce(CASE WHEN regexp_full_match(trim(case4_amount_returned), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(case4_amount_returned) AS DECIMAL(18, 2)) END, 0) AS DECIMAL(21, 2)) AS amount_returned_summed
FROM cleaned
