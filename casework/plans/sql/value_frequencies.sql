-- Rows per raw value (null included) of each profiled category column.
SELECT 'race' AS column_name, race AS value, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY race
UNION ALL
SELECT 'gender' AS column_name, gender AS value, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY gender
UNION ALL
SELECT 'request_status' AS column_name, request_status AS value, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY request_status
UNION ALL
SELECT 'bail_status' AS column_name, bail_status AS value, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY bail_status
UNION ALL
SELECT 'case1_charge_type' AS column_name, case1_charge_type AS value, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY case1_charge_type
UNION ALL
SELECT 'case2_charge_type' AS column_name, case2_charge_type AS value, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY case2_charge_type
UNION ALL
SELECT 'case3_charge_type' AS column_name, case3_charge_type AS value, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY case3_charge_type
UNION ALL
SELECT 'case4_charge_type' AS column_name, case4_charge_type AS value, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY case4_charge_type
UNION ALL
SELECT 'case1_bail_disposition' AS column_name, case1_bail_disposition AS value, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY case1_bail_disposition
UNION ALL
SELECT 'facility' AS column_name, facility AS value, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY facility
UNION ALL
SELECT 'attorney_name' AS column_name, attorney_name AS value, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY attorney_name
UNION ALL
SELECT 'employment_status' AS column_name, employment_status AS value, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY employment_status
UNION ALL
SELECT 'homelessness' AS column_name, homelessness AS value, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY homelessness
UNION ALL
SELECT 'case1_case_disposition' AS column_name, case1_case_disposition AS value, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY case1_case_disposition
UNION ALL
SELECT 'case1_bail_refunded' AS column_name, case1_bail_refunded AS value, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY case1_bail_refunded
UNION ALL
SELECT 'case1_disposition' AS column_name, case1_disposition AS value, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY case1_disposition
